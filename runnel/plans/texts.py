"""Word counts and ranked search over the prose of the shared ``documents`` table.

A document is read the way a text file is read line by line: ``\\r\\n``, ``\\r`` and
``\\n`` end a line, a final line break does not start another line, and an empty
document has no lines. Each line is then split at single spaces with Java's rules.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.operators import text as text_ops
from runnel.session import stored
from runnel.sources.tables import read_table

LINE_BREAK = "\r\n|\r|\n"


def text_lines(text: Column) -> Column:
    """Lines of a text as a line-by-line reader yields them."""
    body = F.regexp_replace(text, f"({LINE_BREAK})\\z", "")
    return F.when(text.isNull() | (text == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(body, LINE_BREAK, -1)
    )


def document_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every space-separated token of every line of every document: (word, count)."""
    docs = read_table(spark, tables_dir, "documents").select("text")
    lines = docs.select(F.explode(text_lines(F.col("text"))).alias("line"))
    return text_ops.word_count(lines)


DOCUMENT_WORD_COUNT_SQL = r"""
WITH l AS (
  SELECT unnest(CASE WHEN text IS NULL OR text = '' THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END) AS line
  FROM documents)
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM l)
GROUP BY word
"""


def search_ranked(spark: SparkSession, tables_dir: str, search: str = "the license") -> DataFrame:
    """Documents that hold any word of ``search``, with a BM25 relevance: (doc_id, matched, score).

    Words are runs of letters and digits in any case. ``matched`` counts the different searched
    words a document holds.
    """
    terms = sorted({word.lower() for word in re.findall(r"[^\W_]+", search)})
    words = F.transform(F.filter(F.split("text", r"[^\p{L}\p{N}]+"), lambda w: w != ""), F.lower)
    held = read_table(spark, tables_dir, "documents").select("doc_id", words.alias("words")).where(F.size("words") > 0)
    times = lambda term: F.size(F.filter("words", lambda w: w == term))
    counts = [times(term).alias(f"f{i}") for i, term in enumerate(terms)]
    held = stored(held.select("doc_id", F.size("words").alias("length"), *counts), "search_ranked")  # texts are read once
    found = [F.count_if(F.col(f"f{i}") > 0).alias(f"n{i}") for i in range(len(terms))]
    total = held.agg(F.count("*").alias("documents"), F.avg("length").alias("mean"), *found).first()

    def relevance(i: int) -> Column:
        rarity = math.log(1 + (total["documents"] - total[f"n{i}"] + 0.5) / (total[f"n{i}"] + 0.5))
        f, length = F.col(f"f{i}"), F.col("length") / F.lit(total["mean"])
        return F.lit(rarity) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length))

    matched = sum(((F.col(f"f{i}") > 0).cast("int") for i in range(len(terms))), F.lit(0))
    score = sum((relevance(i) for i in range(len(terms))), F.lit(0.0))
    return held.select("doc_id", matched.alias("matched"), score.alias("score")).where("matched > 0")


SEARCH_RANKED_SQL = r"""
WITH w AS (SELECT doc_id, [lower(x) for x in regexp_extract_all(text, '[\p{L}\p{N}]+')] AS words FROM documents),
d AS (SELECT doc_id, len(words) AS l, len([x for x in words if x = 'the']) AS f, len([x for x in words if x = 'license']) AS g
      FROM w WHERE len(words) > 0),
s AS (SELECT count(*) AS n, avg(l) AS a, count_if(f > 0) AS nf, count_if(g > 0) AS ng FROM d)
SELECT doc_id, ((f > 0)::INTEGER + (g > 0)::INTEGER) AS matched,
       ln(1 + (n - nf + 0.5) / (nf + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / a))
       + ln(1 + (n - ng + 0.5) / (ng + 0.5)) * 2.2 * g / (g + 1.2 * (0.25 + 0.75 * l / a)) AS score
FROM d, s WHERE f > 0 OR g > 0
"""
