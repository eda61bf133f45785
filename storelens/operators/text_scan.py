"""Line-by-line scan of document text for credential-like assignments and dangerous
process or raw-query calls.

Texts are split into lines and filtered inside the JVM with a cheap, looser test (any
keyword of either pattern); only the surviving lines go to an Arrow-batched pandas
function that lists every non-overlapping match with its position. Whole texts are
scanned, every line.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

CREDENTIAL_LABEL = "credential-like assignment"
DANGEROUS_LABEL = "dangerous process/query execution"
# Credential-like assignment: a name containing api key, secret, password, token or passwd,
# assigned a quoted value of six or more characters (case-insensitive).
CREDENTIAL_PATTERN = r"(?i)\b\w*(?:api_?key|secret|password|token|passwd)\w*\s*=\s*[\"'][^\"']{6,}[\"']"
# Dangerous calls: starting a process, shell execution, raw SQL, piping a download into a shell.
DANGEROUS_PATTERN = r"Process\.Start|UseShellExecute\s*=\s*true|FromSqlRaw\(|ExecuteSqlRaw\(|curl[^|]*\|\s*(?:sh|bash)"
# Lines allowed to hold a credential-like assignment; callers pass their own.
DEFAULT_ALLOW: list[str] = []

_CREDENTIAL = re.compile(CREDENTIAL_PATTERN)
_DANGEROUS = re.compile(DANGEROUS_PATTERN)

# Looser JVM-side test made of plain substring searches (much faster than a case-insensitive
# regular expression on long lines): every line either pattern can match passes it. The
# credential words are searched in a lower-cased copy; lines holding a character that
# case-insensitive matching equates with i or s but lower-casing does not map (dotless i,
# dotted capital I, long s) always pass.
_CREDENTIAL_WORDS = ["apikey", "api_key", "secret", "password", "token", "passwd"]
_FOLDING_CHARS = ["\u0131", "\u0130", "\u017f"]
_DANGEROUS_WORDS = ["Process.Start", "UseShellExecute", "FromSqlRaw(", "ExecuteSqlRaw(", "curl"]


def _may_match(line, lowered):
    hint = F.lit(False)
    for word in _CREDENTIAL_WORDS:
        hint = hint | F.contains(lowered, F.lit(word))
    for word in _FOLDING_CHARS + _DANGEROUS_WORDS:
        hint = hint | F.contains(line, F.lit(word))
    return hint


MATCHES = T.ArrayType(T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("match_start", T.IntegerType()),
    T.StructField("match", T.StringType()),
]))


def line_matches(line: str) -> list[dict]:
    """Every non-overlapping leftmost match of each pattern, left to right."""
    found = [{"label": CREDENTIAL_LABEL, "match_start": m.start(), "match": m.group(0)}
             for m in _CREDENTIAL.finditer(line)]
    found += [{"label": DANGEROUS_LABEL, "match_start": m.start(), "match": m.group(0)}
              for m in _DANGEROUS.finditer(line)]
    return found


@pandas_udf(MATCHES)
def _matches(lines: pd.Series) -> pd.Series:
    return lines.map(lambda s: line_matches(s) if s is not None else [])


def document_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, line_no, line): texts split at line feeds, 1-based line numbers."""
    return documents.select("doc_id", F.posexplode(F.split(F.col("text"), "\n", -1)).alias("pos", "line")).select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def scan_text_patterns(documents: DataFrame, allow: list[str] | None = None) -> DataFrame:
    """One row per match: doc, line number, label, 0-based start in the line, matched text,
    and whether an allow-listed text on the same line excuses a credential match."""
    allow = DEFAULT_ALLOW if allow is None else list(allow)
    candidates = (
        document_lines(documents)
        .withColumn("__lower", F.lower(F.col("line")))
        .where(_may_match(F.col("line"), F.col("__lower")))
        .drop("__lower")
    )
    found = candidates.select("doc_id", "line_no", "line", F.explode(_matches(F.col("line"))).alias("m"))
    on_allowed_line = F.lit(False)
    for text in allow:
        on_allowed_line = on_allowed_line | F.contains(F.col("line"), F.lit(text))
    return found.select(
        "doc_id", "line_no", F.col("m.label").alias("label"), F.col("m.match_start").alias("match_start"),
        F.col("m.match").alias("match"),
        ((F.col("m.label") == CREDENTIAL_LABEL) & on_allowed_line).alias("allowed"),
    )
