"""Fill-in-the-middle rewriting of texts, by one regular-expression match per text.

A text is a run of units: words of ASCII letters, or any other single character.
``regexp_count`` gives their number, and a hash of the document's id picks two
cuts.  A pattern made for the row then takes the prefix as ``unit{a}``, the middle
as ``unit{b-a}`` and the suffix as the rest, and the replacement puts them in the
order that the model learns from.  Possessive quantifiers make the match run
straight through, so a text's length costs neither backtracking nor stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.sources.tables import read_table

UNIT = "[A-Za-z]+|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of the texts that are rewritten, and of these, percent that start with the suffix.
REWRITTEN = 90
SUFFIX_FIRST = 20


def _numbers(key: Column, count: int) -> list[Column]:
    """Unsigned 32-bit numbers from the SHA-256 of ``key``."""
    digest = F.sha2(key.cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(count)]


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Rewrite every text of ``docs`` (doc_id, text) for fill-in-the-middle training.

    Returns doc_id, text (null: empty), n (units), form and output.  ``form`` is
    "psm" (prefix, suffix, middle), "spm" (suffix, prefix, middle) or "plain": the
    text as it is, where it is empty, holds a marker itself or isn't chosen.  Equal
    ids of one seed are cut alike; a null id hashes as empty text.  Repeated rows
    stay; other columns are left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.regexp_count(text, F.lit(UNIT)).cast("long").alias("n"))
    one, two, chosen, order = _numbers(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 4)
    one, two = one % (F.col("n") + 1), two % (F.col("n") + 1)
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(marker))
    form = F.when((F.col("text") == "") | marked | (chosen % 100 >= REWRITTEN), "plain").when(order % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    rows = rows.select("doc_id", "text", "n", form.alias("form"), F.least(one, two).alias("a"), F.greatest(one, two).alias("b"))
    unit = f"(?:{UNIT.replace('+', '++')})"
    pattern = F.format_string(rf"(?s)\A({unit}{{%d}}+)({unit}{{%d}}+)(.*+)", F.col("a"), F.col("b") - F.col("a"))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    return rows.select("doc_id", "text", "n", "form", output.alias("output"))


def parts(form: Column, output: Column) -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix of a rewritten text; null where it is plain."""
    cut = F.when(form != "plain", F.split(output, "<[PSM]>"))
    first, second = F.get(cut, F.lit(1)), F.get(cut, F.lit(2))
    return F.when(form == "psm", first).otherwise(second), F.get(cut, F.lit(3)), F.when(form == "psm", second).otherwise(first)


def restore(form: Column, output: Column) -> Column:
    """The text that ``output`` was made from."""
    return F.when(form == "plain", output).otherwise(F.concat(*parts(form, output)))


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's rewriting as digests, with the digest of the text restored from it."""
    form, output = F.col("form"), F.col("output")
    prefix, middle, _ = parts(form, output)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n", "form",
        F.length(prefix).cast("long").alias("prefix_chars"), F.length(middle).cast("long").alias("middle_chars"),
        digest(output).alias("output_sha256"), digest(restore(form, output)).alias("restored_sha256"),
    )
