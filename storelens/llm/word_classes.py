"""Language-model scoring with word classes found by exchange.

Every word of the training texts is put into a class so that the class of a word says most
about the class of the next (exchange clustering). The most frequent words are exchanged one by
one and give the classes a start; then all words choose their class in sweeps over the texts,
from how often each class stands beside them. A text's probability comes from class transitions
and from how often a class emits the word, mixed with plain word frequencies, so no word is
impossible.

The ``LOCAL_WORDS`` most frequent words are numbered, and the training texts are stored once as
these numbers for the sweeps; every worker holds their classes. The classes of all rarer words stay
in a table, which each sweep joins to the places where these words stand. Both kinds choose in every
sweep and count alike as neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.rows import read_table
from storelens.llm.text_arrays import lower_ascii, prefix_hash, span_hashes, text_slices, word_bounds
from storelens.session import discard, materialize

# Words that give the classes their start, and the number of classes.
FIRST_WORDS = 1000
CLASSES = 32
SWEEPS = 6
# Two more classes: words never seen (or without a class yet), and the end token.
UNSEEN, LAST, WIDTH = CLASSES, CLASSES + 1, CLASSES + 2
# A neighbour whose class is not at hand.
ABSENT = -1
# Words whose counts and classes every worker holds (a few bytes each); those of all others are joined.
LOCAL_WORDS = 2_000_000
# Tokens whose neighbours are counted in memory before the sums are passed on.
COUNTED_TOKENS = 1 << 21
CLASS_WEIGHT = 0.7
END = np.uint64(1)
# Lists of numbers are kept as bytes, which Spark copies whole; it would convert an array value by value.
CODE, HASH = np.dtype(np.int32), np.dtype(np.int64)
# How often (``times``) a class stands beside a word: in one run of tokens, and in all.
COUNT = np.dtype([("slot", np.int8), ("times", np.int32)])
TOTAL = np.dtype([("slot", np.int8), ("times", np.int64)])


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text followed by the end token, and ``rows + 1`` bounds."""
    data = lower_ascii(data)
    starts, ends, first = word_bounds(data, offsets)
    bounds = first + np.arange(len(first))
    tokens = np.full(bounds[-1], END, dtype=np.uint64)
    inside = np.ones(len(tokens), dtype=bool)
    inside[bounds[1:] - 1] = False
    tokens[inside] = span_hashes(prefix_hash(data), starts, ends)
    return tokens, bounds


def _word_counts(batches):
    for batch in batches:
        parts = [_tokens(data, offsets)[0] for _, data, offsets in text_slices(batch.column("text"))]
        if parts:
            words, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts.astype(np.int64))], names=["word", "n"])


def _finder(keys: np.ndarray):
    """A function that gives the place of each token in the sorted ``keys``; ``len(keys)`` for others.

    Hashes are spread evenly, so their leading bits lead to within a few places of the key."""
    if not len(keys):
        return lambda tokens: np.zeros(len(tokens), dtype=np.int64)
    bits, last = len(keys).bit_length(), len(keys) - 1
    shift = np.uint64(64 - bits)
    ends = np.cumsum(np.bincount((keys >> shift).astype(np.int64), minlength=1 << bits))
    starts = np.minimum(np.concatenate([[0], ends[:-1]]), last).astype(np.int32)

    def find(tokens: np.ndarray) -> np.ndarray:
        at = starts[tokens >> shift]
        short = np.flatnonzero(keys[at] < tokens)
        while len(short := short[at[short] < last]):
            at[short] += 1
            short = short[keys[at[short]] < tokens[short]]
        return np.where(keys[at] == tokens, at, len(keys))

    return find


def _place_in(words: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Place of each token in a few sorted ``words``; ``len(words)`` for others."""
    if not len(words):
        return np.zeros(len(tokens), dtype=np.int64)
    at = np.minimum(np.searchsorted(words, tokens), len(words) - 1)
    return np.where(words[at] == tokens, at, len(words))


def exchange_classes(pairs: np.ndarray, classes: int, fixed: int, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of every word from the matrix of pair counts (previous word, next word).

    Each word in turn moves to the class that most raises the likelihood of the class pairs.
    The last ``fixed`` words keep a class each, numbered after the others.
    """
    h = lambda x: x * np.log(np.maximum(x, 1e-12))
    words = len(pairs) - fixed
    place = np.concatenate([np.arange(words) % classes, classes + np.arange(fixed)])
    total = classes + fixed
    member = np.eye(total)[place]
    counts = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = False
        for w in range(words):
            after, before, own = pairs[w] @ member, pairs[:, w] @ member, pairs[w, w]
            old = place[w]
            after[old] -= own
            before[old] -= own
            counts[old] -= after
            counts[:, old] -= before
            counts[old, old] -= own
            rows, cols = counts.sum(1), counts.sum(0)
            diagonal = np.diag(counts)
            gain = (h(counts + after) - h(counts)).sum(1) + (h(counts + before[:, None]) - h(counts)).sum(0)
            gain += h(diagonal + after + before + own) + h(diagonal) - h(diagonal + after) - h(diagonal + before)
            gain -= h(rows + after.sum() + own) - h(rows) + h(cols + before.sum() + own) - h(cols)
            new = int(np.argmax(gain[:classes]))
            new = old if gain[old] >= gain[new] - 1e-9 else new
            counts[new] += after
            counts[:, new] += before
            counts[new, new] += own
            member[w, old], member[w, new], place[w] = 0, 1, new
            moved |= new != old
        if not moved:
            break
    return place


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each row's run of ``values`` as bytes."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.dtype.itemsize)
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())]).cast(pa.binary())


def _unpacked(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows end to end, and ``rows + 1`` bounds."""
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, kind), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    size = int(offsets[-1] - offsets[0])
    values = np.frombuffer(column.buffers()[2], kind, size // kind.itemsize, int(offsets[0])) if size else np.zeros(0, kind)
    return values, (offsets - offsets[0]) // kind.itemsize


def _counts(slot: np.ndarray, times: np.ndarray, kind: np.dtype) -> np.ndarray:
    both = np.empty(len(slot), kind)
    both["slot"], both["times"] = slot, times
    return both


def _numbered(shared, batches):
    """Each text as the numbers of its words, from its end token before the text to the one
    after it; ``len(keys)`` for words without a number, whose hashes follow in ``rare``."""
    find, size = _finder(shared.value), len(shared.value)
    for batch in batches:
        for _, data, offsets in text_slices(batch.column("text")):
            tokens, bounds = _tokens(data, offsets)
            codes = find(tokens).astype(np.int32)
            rare = codes == size
            rare_bounds = np.concatenate([[0], np.cumsum(rare)])[bounds]
            yield pa.RecordBatch.from_arrays([_packed(codes, bounds), _packed(tokens[rare], rare_bounds)], names=["codes", "rare"])


def _rare_neighbours(size: int, batches):
    """Every place of a word without a number, with the words before and after it: their
    numbers or, without one, their hashes."""
    for batch in batches:
        words = _unpacked(batch.column("codes"), CODE)[0].astype(np.int64)
        at = np.flatnonzero(words == size)
        words[at] = _unpacked(batch.column("rare"), HASH)[0]
        # Every text ends with the end token, which also stands before the first word.
        yield pa.RecordBatch.from_arrays([pa.array(words[x]) for x in (at, at - 1, at + 1)], names=["word", "before", "after"])


def _first_places(texts: DataFrame, first: np.ndarray, size: int, end: int) -> np.ndarray:
    """Classes of the words numbered ``first``, exchanged on the counts of their pairs."""
    width = len(first) + 2  # then: any other word, the end
    spot = np.full(size + 1, len(first), dtype=np.int64)
    spot[first], spot[end] = np.arange(len(first)), width - 1
    shared = texts.sparkSession.sparkContext.broadcast(spot)

    def cells(batches):
        for batch in batches:
            at = shared.value[_unpacked(batch.column("codes"), CODE)[0]]
            # Every text ends with the end token, which also stands before the first word.
            found, n = np.unique(np.roll(at, 1) * width + at, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n.astype(np.int64))], names=["cell", "n"])

    counts = texts.select("codes").mapInArrow(cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    shared.unpersist()
    matrix = np.bincount(counts["cell"].to_numpy(), counts["n"].to_numpy(), width * width).reshape(width, width)
    return exchange_classes(matrix, CLASSES, 2)[:len(first)]


def _rows(cells: np.ndarray, times: np.ndarray):
    """The words of sorted ``cells`` (word, then slot), and their slots and times."""
    row = cells // (2 * WIDTH)
    heads = np.flatnonzero(np.diff(row, prepend=-1))
    return row[heads].astype(np.int64), _packed(_counts(cells - row * (2 * WIDTH), times, COUNT), np.append(heads, len(row)))


def _beside(codes: np.ndarray, place: np.ndarray):
    """Of each numbered word its class ``place``, and how often (``times``) each class stands before
    it (``slot`` is the class) and after it (``slot`` is the class and ``WIDTH``), over texts that lie
    end to end. Each ends with the end token, which stands before the first word, too. Neighbours
    without a number are left out: :func:`_beside_rare` counts them."""
    places, own = place[codes], codes * np.int32(2 * WIDTH)
    before, after, numbered = np.roll(places, 1), np.roll(places, -1), places != ABSENT
    cells = np.concatenate([(own + before)[numbered & (before != ABSENT)], (own + after + np.int32(WIDTH))[numbered & (after != ABSENT)]])
    word, counts = _rows(*np.unique(cells, return_counts=True))
    return pa.RecordBatch.from_arrays([pa.array(word), pa.array(place[word]), counts], names=_BESIDE_NAMES)


def _beside_rare(word: np.ndarray, own: np.ndarray, before: np.ndarray, after: np.ndarray, place: np.ndarray):
    """The same for places of words without a number, of class ``own``: what stands beside them, and
    they beside their neighbours. Of two such words side by side each counts for the other."""
    size = len(place) - 1
    at_hand = lambda x: place[np.where((x >= 0) & (x < size), x, size)]
    left, right = at_hand(before), at_hand(after)
    kinds, number = np.unique(np.concatenate([word, word, before, after]), return_inverse=True)
    slots = np.concatenate([np.maximum(left, 0), np.maximum(right, 0) + WIDTH, own + WIDTH, own])
    counted = np.concatenate([left != ABSENT, right != ABSENT, np.ones(2 * len(word), dtype=bool)])
    cells, at = np.unique(number * (2 * WIDTH) + slots, return_inverse=True)
    row, counts = _rows(cells, np.bincount(at, counted))
    places = at_hand(kinds)
    places[number[:len(word)]] = own
    return pa.RecordBatch.from_arrays([pa.array(kinds[row]), pa.array(places[row]), counts], names=_BESIDE_NAMES)


_BESIDE = "word long, place byte, counts binary"
_BESIDE_NAMES = ["word", "place", "counts"]


def _gathered(batches, parts, size):
    """Whole texts' arrays from ``parts``, joined until they hold ``size`` tokens."""
    held, tokens = [], 0
    for batch in batches:
        for part in parts(batch):
            held.append(part)
            tokens += len(part[0])
            if tokens >= size:
                yield [np.concatenate(x) for x in zip(*held)]
                held, tokens = [], 0
    if tokens:
        yield [np.concatenate(x) for x in zip(*held)]


def _summed(beside: DataFrame) -> DataFrame:
    """One row per word, with its class and the sums of its counts. A word has at most one row for
    each run of ``COUNTED_TOKENS`` tokens, so no word's rows are many."""
    def run(batches):
        last, open_sum, open_place = None, None, None
        for batch in batches:
            if not len(batch):
                continue
            word = batch.column("word").to_numpy()
            new = np.concatenate([[True], word[1:] != word[:-1]])
            heads = np.flatnonzero(new)
            counts, bounds = _unpacked(batch.column("counts"), COUNT)
            cells = np.repeat(np.cumsum(new) - 1, np.diff(bounds)) * (2 * WIDTH) + counts["slot"]
            sums = np.bincount(cells, counts["times"], len(heads) * 2 * WIDTH).reshape(-1, 2 * WIDTH).astype(np.int64)
            # Rows that do not know the word's class hold ABSENT, which is less than any class.
            words, places = word[heads], np.maximum.reduceat(batch.column("place").to_numpy(), heads)
            if last is not None:
                if words[0] == last:
                    sums[0] += open_sum
                    places[0] = max(places[0], open_place)
                else:
                    words, sums, places = np.append(last, words), np.concatenate([open_sum[None], sums]), np.append(open_place, places)
            last, open_sum, open_place = words[-1], sums[-1], places[-1]
            if len(words) > 1:
                yield made(words[:-1], places[:-1], sums[:-1])
        if last is not None:
            yield made(np.array([last]), np.array([open_place]), open_sum[None])

    def made(words, places, sums):
        # Most words meet few classes: only those are written.
        row, slot = np.nonzero(sums)
        counts = _packed(_counts(slot, sums[row, slot], TOTAL), np.searchsorted(row, np.arange(len(words) + 1)))
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(places), counts], names=_BESIDE_NAMES)

    return beside.repartition("word").sortWithinPartitions("word").mapInArrow(run, _BESIDE)


def _cells(batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, slot and count of every entry of summed rows."""
    totals, bounds = _unpacked(batch.column("counts"), TOTAL)
    return np.repeat(np.arange(len(batch)), np.diff(bounds)), totals["slot"].astype(np.int64), totals["times"].copy()


def _transitions(near: DataFrame) -> np.ndarray:
    """How often each class follows each, from the summed rows of all words."""
    def run(batches):
        total = np.zeros(WIDTH * WIDTH)
        for batch in batches:
            rows, slot, times = _cells(batch)
            after = slot >= WIDTH
            own = batch.column("place").to_numpy().astype(np.int64)[rows[after]]
            total += np.bincount(own * WIDTH + slot[after] - WIDTH, times[after], WIDTH * WIDTH)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(WIDTH * WIDTH)), pa.array(total)], names=["cell", "n"])

    cells = near.mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(cells["cell"].to_numpy(), cells["n"].to_numpy(), WIDTH * WIDTH).reshape(WIDTH, WIDTH)


def _chosen(near: DataFrame, follow: np.ndarray) -> DataFrame:
    """``word``, its count ``n``, its class ``place`` and the one under which its neighbours are
    most likely (``best``)."""
    smooth = follow + 0.1
    gain = np.log(np.concatenate([smooth[:, :CLASSES], (smooth[:CLASSES] / smooth[:CLASSES].sum(1, keepdims=True)).T]))
    size = np.log(smooth.sum(0)[:CLASSES])

    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            rows, slot, times = _cells(batch)
            heads = np.searchsorted(rows, np.arange(len(batch)))
            n = np.add.reduceat(np.where(slot < WIDTH, times, 0), heads)
            score = np.add.reduceat(gain[slot] * times[:, None], heads) - n[:, None] * size
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(n), batch.column("place"), pa.array(score.argmax(1).astype(np.int8))],
                                             names=["word", "n", "place", "best"])

    return near.mapInArrow(run, "word long, n long, place byte, best byte")


def train(texts: DataFrame) -> tuple[dict, DataFrame]:
    """The model, which holds the ``LOCAL_WORDS`` most frequent words of ``texts``, and the count
    and class of every other word (``word``, ``n``, ``place``)."""
    spark = texts.sparkSession
    counts = materialize(texts.select("text").mapInArrow(_word_counts, "word long, n long")
                         .groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    # The least count that at most LOCAL_WORDS words reach, from the counts of counts.
    spectrum = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).limit(LOCAL_WORDS).toArrow()
    fits = spectrum["n"].to_numpy()[np.cumsum(spectrum["words"].to_numpy()) <= LOCAL_WORDS]
    least = int(fits.min() if len(fits) else 2 ** 62)
    frequent = counts.where((F.col("n") >= least) | (F.col("word") == int(END))).toArrow()
    discard(counts)
    keys, sizes = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(keys)
    keys, sizes = keys[order], sizes[order]
    if not len(keys):
        model = {"keys": keys, "sizes": sizes, "place": np.zeros(0, np.int8), "emitted": np.zeros(WIDTH),
                 "moves": np.full((WIDTH, WIDTH), 1 / WIDTH), "tokens": 0, "kinds": 0}
        return model, spark.createDataFrame([], "word long, n long, place int")
    shared = spark.sparkContext.broadcast(keys)
    end = int(np.searchsorted(keys, END))
    numbered = materialize(texts.select("text").mapInArrow(lambda batches: _numbered(shared, batches), "codes binary, rare binary"),
                           "word_numbers")
    shared.unpersist()
    size = len(keys)
    first = np.lexsort((keys, -sizes))[:FIRST_WORDS + 1]
    first = first[first != end]
    place = np.full(size + 1, UNSEEN, dtype=np.int8)
    place[first], place[end], place[size] = _first_places(numbered, first, size, end), LAST, ABSENT
    is_rare = ~F.col("word").between(0, size - 1)
    spots = None
    if kinds > size:
        spots = materialize(numbered.mapInArrow(lambda batches: _rare_neighbours(size, batches), "word long, before long, after long"), "rare_words")

    def sweep(place: np.ndarray, rare_places: DataFrame | None) -> tuple[DataFrame, np.ndarray]:
        current = spark.sparkContext.broadcast(place)

        def run(batches):
            for (codes,) in _gathered(batches, lambda b: [(_unpacked(b.column("codes"), CODE)[0],)], COUNTED_TOKENS):
                yield _beside(codes, current.value)

        def run_rare(batches):
            columns = lambda b: [[b.column(c).to_numpy() for c in ("word", "place", "before", "after")]]
            for word, own, before, after in _gathered(batches, columns, COUNTED_TOKENS // 4):
                yield _beside_rare(word, own, before, after, current.value)

        beside = numbered.select("codes").mapInArrow(run, _BESIDE)
        if spots is not None:
            placed = spots.withColumn("place", F.lit(UNSEEN).cast("byte")) if rare_places is None else spots.join(rare_places, "word")
            beside = beside.union(placed.mapInArrow(run_rare, _BESIDE))
        near = materialize(_summed(beside), "word_neighbours")
        current.unpersist()
        return near, _transitions(near)

    near, follow = sweep(place, None)
    for turn in range(SWEEPS):
        # Words that have a class move in every second sweep, so that neighbours do not swap places.
        moves = (F.col("place") == UNSEEN) | (F.col("word").bitwiseAND(1) == turn % 2)
        rare_places = _chosen(near.where(is_rare), follow).select("word", F.when(moves, F.col("best")).otherwise(F.col("place")).alias("place"))
        found = _chosen(near.where(~is_rare), follow).select("word", "best").toArrow()
        word, new = found["word"].to_numpy(), found["best"].to_numpy()
        moved = (word != end) & ((place[word] == UNSEEN) | (keys[word] % np.uint64(2) == turn % 2))
        place[word[moved]] = new[moved]
        before = near
        near, follow = sweep(place, rare_places)
        discard(before)
    chosen = materialize(_chosen(near.where(is_rare), follow).select("word", "n", F.col("place").cast("int").alias("place")), "word_places")
    discard(near, numbered, *([] if spots is None else [spots]))
    rarer = np.zeros(WIDTH)
    for row in chosen.groupBy("place").agg(F.sum("n").alias("n")).collect():
        rarer[row.place] = row.n
    emitted = np.bincount(place[:-1], sizes, WIDTH) + rarer
    moves = follow + 0.1
    return {"keys": keys, "sizes": sizes, "place": place[:-1], "emitted": emitted, "moves": moves / moves.sum(1, keepdims=True),
            "tokens": int(tokens), "kinds": int(kinds)}, chosen


def _log_scores(model: dict, before: np.ndarray, kind: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Plain and model score of words of class ``kind`` after words of class ``before``."""
    plain = (count + 1.0) / (model["tokens"] + model["kinds"] + 1)
    emit = np.where(kind == UNSEEN, 1.0, count / np.maximum(model["emitted"][kind], 1))
    return np.log10(plain), np.log10(CLASS_WEIGHT * model["moves"][before, kind] * emit + (1 - CLASS_WEIGHT) * plain)


def _scored(model: dict, find, data: np.ndarray, offsets: np.ndarray):
    """Per text: tokens, and of those that are at hand like the word before them the known
    ones, base score and model score. The others follow as pairs (word before, word), end to
    end with bounds: a word at hand is its place in the model's keys, another its hash."""
    tokens, bounds = _tokens(data, offsets)
    keys = model["keys"]
    at = find(tokens)
    local = at < len(keys)
    code = np.where(local, at, tokens.view(np.int64))
    end = find(np.array([END]))[0]
    previous = np.concatenate([[end if end < len(keys) else int(END)], code[:-1]])
    previous_local = np.concatenate([[end < len(keys)], local[:-1]])
    here = local & previous_local
    place = np.append(model["place"], UNSEEN)
    safe = lambda x, ok: place[np.where(ok, x, len(keys))]
    base, score = _log_scores(model, safe(previous, previous_local), safe(code, local), np.append(model["sizes"], 0)[at])
    total = lambda x: np.add.reduceat(np.where(here, x, 0), bounds[:-1])
    rest = np.stack([previous[~here], code[~here]], axis=1).ravel()
    open_pairs = np.add.reduceat((~here).astype(np.int64), bounds[:-1])
    return np.diff(bounds), total(np.ones(len(here), np.int64)), total(base), total(score), rest, np.concatenate([[0], np.cumsum(2 * open_pairs)])


def score_texts(docs: DataFrame, model: dict, counts: DataFrame) -> DataFrame:
    """``row`` (the row of ``docs`` without its text), ``n_tokens``, ``n_known``, ``base_score``
    and ``score`` (log10 probabilities). A null or empty text is its end token alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        find = _finder(shared.value["keys"])
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                n, known, base, score, rest, bounds = _scored(shared.value, find, data, offsets)
                part = batch.slice(row, len(n))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(n.astype(np.int64)), pa.array(known), pa.array(base), pa.array(score),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(rest))],
                    names=["row", "n_tokens", "n_known", "base_score", "score", "rest"])

    def finish(batches):
        model = shared.value
        for batch in batches:
            if not len(batch):
                continue
            word, size, kind = (x.to_numpy() for x in batch.column("found").flatten().flatten())
            word, at = np.unique(word, return_index=True)
            lists = batch.column("rest")
            code = lists.flatten().to_numpy()
            local = (code >= 0) & (code < len(model["keys"]))
            spot = np.where(local, code, len(model["keys"]))
            found = _place_in(word, code)
            pick = lambda own, joined, none: np.where(local, np.append(own, none)[spot], np.append(joined[at], none)[found])
            place, count = pick(model["place"], kind, UNSEEN), pick(model["sizes"], size, 0)
            scores = _log_scores(model, place[::2], place[1::2], count[1::2])
            ends = (np.asarray(lists.offsets) - lists.offsets[0].as_py()) // 2
            columns = {c: batch.column(c) for c in ("row", "n_tokens")}
            for name, extra in (("n_known", (count[1::2] > 0).astype(np.int64)), ("base_score", scores[0]), ("score", scores[1])):
                sums = np.add.reduceat(np.append(extra, 0), ends[:-1]) * (np.diff(ends) > 0)
                columns[name] = pa.array(batch.column(name).to_numpy() + sums)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text")
    kind = rows.schema["row"].dataType.simpleString()
    result = f"row {kind}, n_tokens long, n_known long, base_score double, score double"
    scored = materialize(rows.mapInArrow(run, f"{result}, rest array<long>")
                         .withColumn("line", F.monotonically_increasing_id()), "word_scores")
    looked_up = (scored.select("line", F.explode(F.array_distinct("rest")).alias("word"))
                 .where(~F.col("word").between(0, len(model["keys"]) - 1)).join(counts, "word")
                 .groupBy("line").agg(F.collect_list(F.struct("word", "n", "place")).alias("found")))
    nothing = F.array().cast("array<struct<word:bigint,n:bigint,place:int>>")
    return scored.join(looked_up, "line", "left").select(
        "row", "n_tokens", "n_known", "base_score", "score", "rest", F.coalesce("found", nothing).alias("found")).mapInArrow(finish, result)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every document of the ``documents`` table. A seventh of the documents, by a
    checksum of the id, is held out from training."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False)).alias("held_out"))
    model, counts = train(docs.where("not held_out"))
    return score_texts(docs, model, counts).select(
        "row.doc_id", "row.held_out", "n_tokens", "n_known", F.lit(model["tokens"]).cast("bigint").alias("train_tokens"),
        "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
