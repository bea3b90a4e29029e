"""Landed HTTP responses: status gate, JSON parsing, validation and unnesting.

A landed response row carries ``status`` and the raw ``body`` text.  Bodies are
parsed by Spark's JSON reader against a declared schema, so no value's type
depends on one batch, and nothing leaves the JVM.

A body is *one complete JSON document* when, put between brackets with a mark
behind it, it reads as an array of itself and the mark.  The feeds' arrays are first read as texts and each
element is then parsed on its own, so one odd value never loses its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

AIR_COLUMNS = (
    "dataTime",
    "sidoName",
    "stationName",
    "so2Value",
    "coValue",
    "o3Value",
    "no2Value",
    "pm10Value",
)

# Outcome labels of a landed response, in the order they are tested.
BAD_STATUS = "bad_status"
NO_BODY = "no_body"
NOT_JSON = "not_json"
NO_ITEMS = "no_items"
NO_RESULTS = "no_results"
OK = "ok"


def string_struct(fields) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def _within(name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind)])


#: What is read of an air-feed body: the records as texts, and the total.
AIR_BODY = _within("response", _within("body", _within("items", T.ArrayType(T.StringType())).add("totalCount", T.StringType())))


def status_ok(status: Column | str = "status") -> Column:
    """True only for HTTP status exactly 200 (null is false)."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s == 200, F.lit(False))


def parse_responses(responses: DataFrame, schema: T.StructType, on_error: str = "fail", strict: bool = True, body: str = "body", out: str = "doc") -> DataFrame:
    """Add ``out``: each body parsed against ``schema``.

    With ``strict``, each value must be of its field's type; without it, a value
    of another type is null, and each body is parsed only once.  A body that is
    not one complete JSON document (or is null) is handled by ``on_error``:

    * ``"fail"``: the job fails, naming the first such body it meets;
    * ``"drop"``: the row is removed;
    * ``"null"``: the row stays with a null ``out``.
    """
    if on_error not in ("fail", "drop", "null"):
        raise ValueError(f"unknown on_error mode: {on_error!r}")
    read = responses.withColumn("_read", _json_documents(F.col(body), schema))
    found = _sole_document(F.col("_read"), F.col(body))
    if strict:
        corrupt = "_corrupt_record"
        typed = F.from_json(F.col(body), T.StructType([*schema.fields, T.StructField(corrupt, T.StringType())]), {"columnNameOfCorruptRecord": corrupt})
        found = F.when(typed[corrupt].isNull(), found)
    parsed = read.withColumn(out, found).drop("_read")
    doc = F.col(out)
    if on_error == "drop":
        return parsed.where(doc.isNotNull())
    if on_error == "fail":
        guard = F.when(doc.isNotNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("response body is not one JSON document: "), F.coalesce(F.substring(F.col(body), 1, 200), F.lit("null"))))
        )
        return parsed.where(guard)
    return parsed


#: Field of the mark that is read after each body.
_MARK = "_after_body"


def _documents(body: Column, mark: Column, schema: T.ArrayType) -> Column:
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(F.concat(F.lit("["), body, F.lit(","), mark, F.lit("]")), schema, options)


def _json_documents(body: Column, schema: T.StructType) -> Column:
    """The JSON documents in ``body``, each read as ``schema``, and a mark after them.

    Null when the text is not JSON or doesn't fit.
    """
    mark = F.concat(F.lit(f'{{"{_MARK}":'), F.xxhash64(body).cast("string"), F.lit("}"))
    return _documents(body, mark, T.ArrayType(T.StructType([T.StructField(_MARK, T.LongType()), *schema.fields])))


def _sole_document(documents: Column, body: Column) -> Column:
    """The document that ``_json_documents`` found, or null when ``body`` isn't exactly one.

    The mark comes second only after one complete document: more of them move it
    back, and a bracket too many ends the reading before it.
    """
    return F.when((F.size(documents) == 2) & (documents[1][_MARK] == F.xxhash64(body)), documents[0].dropFields(_MARK))


def is_json(body: Column) -> Column:
    """True when ``body`` is one complete JSON document of any shape."""
    mark = F.xxhash64(body).cast("string")
    texts = _documents(body, mark, T.ArrayType(T.StringType()))
    return F.coalesce((F.size(texts) == 2) & (texts[1] == mark), F.lit(False))


def status_gate(responses: DataFrame, on_error: str = "drop", status: str = "status") -> DataFrame:
    """Pass responses whose status is exactly 200.

    * ``"drop"``: remove every other row (null status included);
    * ``"fail"``: fail the job when any row has another or a null status.  The
      check sits inside the filter, so it runs before any row reaches a sink;
    * ``"keep"``: pass every row unchanged.
    """
    if on_error == "keep":
        return responses
    if on_error == "drop":
        return responses.where(F.col(status) == 200)  # drops nulls too, and reaches the Parquet scan
    if on_error == "fail":
        guard = F.when(status_ok(status), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("response status is not 200: "), F.coalesce(F.col(status).cast("string"), F.lit("null"))))
        )
        return responses.where(guard)
    raise ValueError(f"unknown on_error mode: {on_error!r}")


def classify_air_responses(responses: DataFrame, item_fields=AIR_COLUMNS) -> DataFrame:
    """Add ``outcome`` and ``items`` to landed air responses.

    outcome is the first that applies: bad_status, no_body, not_json,
    no_items, ok.  ``items`` holds the parsed records for ok responses only.
    """
    b = F.col("body")
    parsed = parse_responses(responses, AIR_BODY, on_error="null", strict=False, out="_doc").withColumn("_texts", F.col("_doc.response.body.items"))
    outcome = (
        F.when(~status_ok("status"), F.lit(BAD_STATUS))
        .when(b.isNull() | (F.length(b) == 0), F.lit(NO_BODY))
        .when(F.col("_texts").isNotNull(), F.lit(OK))
        .when(~is_json(b), F.lit(NOT_JSON))
        .otherwise(F.lit(NO_ITEMS))
    )
    records = F.transform("_texts", lambda text: F.from_json(text, string_struct(item_fields)))
    return (
        parsed.withColumn("outcome", outcome)
        .withColumn("items", F.when(F.col("outcome") == OK, records))
        .drop("_doc", "_texts")
    )


def accepted_air_items(responses: DataFrame, item_fields=AIR_COLUMNS, keep=(), check_status: bool = True, position: str | None = None) -> DataFrame:
    """One row per record of response.body.items of every accepted response.

    Accepted: status exactly 200 (unless ``check_status`` is false) and a body
    that is one complete JSON document with an array at response.body.items.
    Columns: ``keep`` (response columns carried along), the record's place in
    the array as ``position`` if one is named, then the item fields as text exactly as sent; an element that is no record has them null.  No
    action runs, so batch and streaming share it.
    """
    rows = status_gate(responses) if check_status else responses
    parsed = parse_responses(rows.select(*keep, "body"), AIR_BODY, on_error="null", strict=False, out="_doc")
    # The outer form with a test of the position keeps Spark from parsing each body again in a filter.
    items = parsed.select(*keep, F.posexplode_outer("_doc.response.body.items").alias("_pos", "_text")).where("_pos is not null")
    keep = [*keep, *([F.col("_pos").alias(position)] if position else [])]
    items = items.select(*keep, F.from_json("_text", string_struct(item_fields)).alias("_item"))
    return items.select(*items.columns[:-1], "_item.*")


def unnest_records(df: DataFrame, path: str, keep=()) -> DataFrame:
    """One row per element of the array of records at ``path``; ``keep`` columns repeat."""
    return df.select(*keep, F.inline(F.col(path)))


def unnest_series(df: DataFrame, groups: str = "results", points: str = "data", keep=()) -> DataFrame:
    """Two-level flatten: one row per point of every group of the ``groups`` array.

    Columns: ``keep``, ``group_pos`` and ``pos`` (0-based positions in the
    arrays), the point fields, then the group's other fields (such as its
    title) repeated on each of its points.  A group without points (empty or
    null array) gives no rows.  Both levels are generators inside one stage.
    """
    group_type = df.schema[groups].dataType.elementType
    parent = [f.name for f in group_type.fields if f.name != points]
    point_fields = group_type[points].dataType.elementType.fieldNames()
    # The outer forms with a test of the position keep Spark from parsing each body again in a filter.
    by_group = df.select(*keep, F.posexplode_outer(groups).alias("group_pos", "_group"))
    by_point = by_group.select(
        *keep, "group_pos", *[F.col(f"_group.{n}").alias(n) for n in parent], F.posexplode_outer(f"_group.{points}").alias("pos", "_point")
    ).where("pos is not null")
    return by_point.select(
        *keep,
        F.col("group_pos").cast("int").alias("group_pos"),
        F.col("pos").cast("int").alias("pos"),
        *[F.col(f"_point.{n}").alias(n) for n in point_fields],
        *parent,
    )
