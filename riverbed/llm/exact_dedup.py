"""Exact duplicates by recipes of content-defined chunks.

A text is cut where its own words say so. Equal chunks become one identifier, which is
checked against the contents of all chunks: no two different ones may share it. Texts are
equal when their ordered lists of identifiers are. So a chunk is moved once, however many
texts hold it, and what is compared are short lists.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.storage import join_groups, read_table, stored

WHITESPACE = r"[\x20\x09-\x0D]+"
#: A cut stands where a word of eight characters is followed by one of two, about once in a
#: hundred words of prose in any script, or after a sentence in scripts without spaces.
#: No cut follows a visible ASCII character; told first, that spares most places the longer tests.
CUT = r"(?<![!-~])(?:(?<=\x20[^\x20]{8}\x20)(?=[^\x20]{2}\x20)|(?<=[\u3002\uFF01\uFF1F\u0964]))"

EXACT_GROUPS_SQL = r"""
WITH t AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents),
g AS (SELECT body, min(doc_id) AS keep_id, count(*) AS group_size FROM t GROUP BY body)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(body) AS text_sha256
FROM t JOIN g USING (body)
"""


def chunk_identifier(chunk: Column, attempt: int) -> Column:
    """128 bits of a chunk as two numbers, others for every attempt."""
    return F.array(F.xxhash64(F.lit(2 * attempt), chunk), F.xxhash64(F.lit(2 * attempt + 1), chunk))


def normalized(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.regexp_replace(F.coalesce(text_col, F.lit("")), WHITESPACE, " ").alias("body"))


def verified_attempt(bodies: DataFrame, identify: Callable[[Column, int], Column]) -> int:
    """The first attempt whose identifiers tell all different chunks of the corpus apart.

    Equal chunks are put together, first within each task, and each is moved once.
    """
    chunks = bodies.select(F.explode(F.split("body", CUT)).alias("chunk"))
    attempt = 0
    while True:
        distinct = chunks.select("chunk", identify(F.col("chunk"), attempt).alias("identifier")).distinct()
        if distinct.groupBy("identifier").count().where("count > 1").isEmpty():
            return attempt
        attempt += 1


def chunk_recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  identify: Callable[[Column, int], Column] = chunk_identifier) -> DataFrame:
    """``doc_id, recipe, text_sha256``: the ordered chunk identifiers of every whole text.

    Runs of white space count as one space; a null text counts as empty. A text without a
    cut is a single chunk.
    """
    bodies = normalized(docs, id_col, text_col)
    attempt = verified_attempt(bodies, identify)
    recipe = F.flatten(F.transform(F.split("body", CUT), lambda c: identify(c, attempt)))
    return bodies.select("doc_id", recipe.alias("recipe"), F.sha2("body", 256).alias("text_sha256"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, the group of equal texts it belongs to and the row that stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. The smallest id stays; a null
    id stays only if its group has no other. Rows repeated under one id are one document
    and share its decision. Other columns are not read; an empty table gives no rows.
    """
    recipes = stored(chunk_recipes(docs, id_col, text_col), "recipes")
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return join_groups(recipes, groups, "recipe", "group_size").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicate groups of the whole ``documents`` table."""
    return exact_groups(read_table(spark, folder, "documents"))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts, all columns kept."""
    kept = exact_groups(docs).where("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")
