"""Strict loading of arrived CSV files held as lines (file_name, line_no, line).

Each feed has a declared schema: an ordered list of fields with a kind. A line is
split on commas outside double quotes, quotes are removed, and fields are checked
left to right. A valid line becomes one typed row; an invalid one is set aside
with the first failing check (``reason``) and the field that failed (``field``).
All checks are native column expressions, so parsing runs inside whole-stage
code generation with no Python in the path.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treelift.functions.dates import strict_date
from treelift.session import finished_runs

SALES_PREFIX = "incoming/sales/"
STORES_PREFIX = "incoming/stores/"
SCREENING_PREFIX = "incoming/screening/"

# While a line is split, this character begins a two-character code: one for a comma within quotes, one for itself.
_CODE = "\x01"
_INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL_TEXT = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *\z"

# Field kinds: required integer types, integers with an empty-means-minus-one rule,
# integers only required when a flag is set, decimals, exact dates and free text.
INT, BIGINT, DOUBLE, DATE, TEXT = "int", "bigint", "double", "date", "text"


def split_fields(text: Column) -> Column:
    """The fields of a CSV line without their quotes, in time that grows with its length only.

    A comma ends a field when an even number of quotes follows it.
    """
    def swapped(column: Column, old: str, new: str) -> Column:
        return F.replace(column, F.lit(old), F.lit(new))

    backwards = F.reverse(F.split(swapped(text, _CODE, _CODE + "c"), '"', -1))
    guarded = F.reverse(F.transform(backwards, lambda piece, after: F.when(after % 2 == 1, swapped(piece, ",", _CODE + "q")).otherwise(piece)))
    return F.transform(F.split(F.array_join(guarded, ""), ",", -1), lambda field: swapped(swapped(field, _CODE + "q", ","), _CODE + "c", _CODE))


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    empty_default: int | None = None      # value used when the field is empty
    masked_by: str | None = None          # flag field; when it is 0 the value becomes -1


@dataclass(frozen=True)
class FeedSchema:
    prefix: str
    fields: tuple[Field, ...]
    header: bool
    quoted: bool = True                   # whether double quotes may enclose a field


# Daily sales files: a header, then nine fields in landed-table order.
SALES_FEED = FeedSchema(SALES_PREFIX, (
    Field("store_id", BIGINT), Field("day_of_week", INT), Field("sale_date", DATE),
    Field("sales", BIGINT), Field("customers", BIGINT), Field("is_open", INT), Field("promo", INT),
    Field("state_holiday", TEXT), Field("school_holiday", TEXT),
), header=True)

# Store extracts: a header, then ten fields in store-table order.
STORES_FEED = FeedSchema(STORES_PREFIX, (
    Field("store_id", BIGINT), Field("store_type", TEXT), Field("assortment", TEXT),
    Field("competition_distance", INT, empty_default=-1),
    Field("competition_since_month", INT, empty_default=-1),
    Field("competition_since_year", INT, empty_default=-1),
    Field("promo2", INT),
    Field("promo2_since_week", INT, masked_by="promo2"),
    Field("promo2_since_year", INT, masked_by="promo2"),
    Field("promo_interval", TEXT),
), header=True)

# Screening extracts: no header, nine numeric fields.
SCREENING_FEED = FeedSchema(SCREENING_PREFIX, (
    Field("visits", INT), Field("glucose", INT), Field("pressure", INT), Field("skinfold", INT),
    Field("insulin", INT), Field("mass_index", DOUBLE), Field("family_score", DOUBLE),
    Field("age", INT), Field("outcome", INT),
), header=False, quoted=False)

FEEDS = (SALES_FEED, STORES_FEED, SCREENING_FEED)


def numeric_feed(names: list[str], prefix: str, kinds: list[str] | None = None) -> FeedSchema:
    """Headerless numeric files with any number of fields; without ``kinds`` all are decimals and the last, the label, is an integer."""
    kinds = kinds or [*[DOUBLE] * (len(names) - 1), INT]
    return FeedSchema(prefix, tuple(map(Field, names, kinds)), header=False, quoted=False)


def screening_feed(column_names: list[str]) -> FeedSchema:
    """The screening feed with caller-given column names (same kinds, same order)."""
    if len(column_names) != len(SCREENING_FEED.fields):
        raise ValueError(f"expected {len(SCREENING_FEED.fields)} column names")
    fields = tuple(Field(n, f.kind) for n, f in zip(column_names, SCREENING_FEED.fields))
    return FeedSchema(SCREENING_PREFIX, fields, header=False, quoted=False)


def read_csv_lines(spark: SparkSession, path: str, name_prefix: str | None = None) -> DataFrame:
    """Lines of the text files at ``path`` as (file_name, line_no, line).

    Each file is read whole (``wholetext``) so that line numbers are exact; files
    are spread over tasks, one file per row. A final newline ends the last line
    rather than starting an empty one; carriage returns stay in the text, as the
    parsers expect. ``name_prefix`` replaces each file's folder, so that files
    can be routed to a feed schema by name (for example ``incoming/sales/``).
    """
    files = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("path"), F.col("value"))
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    file_name = F.concat(F.lit(name_prefix), name) if name_prefix is not None else F.col("path")
    body = F.regexp_replace(F.col("value"), "\n\\z", "")
    lines = files.select(file_name.alias("file_name"),
                         F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"),
                         (F.col("value") == "").alias("__empty"))
    return lines.filter(~F.col("__empty")).select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def _typed(text: Column, kind: str) -> Column:
    if kind in (INT, BIGINT):
        return F.when(text.rlike(_INTEGER_TEXT), F.trim(text).try_cast(kind))
    if kind == DOUBLE:
        number = F.when(text.rlike(_DECIMAL_TEXT), F.trim(text).try_cast("double"))
        return F.when(F.abs(number) < float("inf"), number)
    if kind == DATE:
        return strict_date(text)
    return text


def _field_checks(schema: FeedSchema, parts: Column) -> tuple[list[tuple[Column, str, str]], dict[str, Column]]:
    """Per field: (failure condition, field name, reason) and the typed value."""
    raw = {f.name: parts[i] for i, f in enumerate(schema.fields)}
    values: dict[str, Column] = {}
    checks: list[tuple[Column, str, str]] = []
    for f in schema.fields:
        text = raw[f.name]
        if f.kind == TEXT:
            values[f.name] = text
            continue
        parsed = _typed(text, f.kind)
        empty = text == ""
        bad_reason = "bad_date" if f.kind == DATE else "bad_number"
        if f.empty_default is not None:
            values[f.name] = F.when(empty, F.lit(f.empty_default).cast(f.kind)).otherwise(parsed)
            checks.append(((~empty) & parsed.isNull(), f.name, bad_reason))
        elif f.masked_by is not None:
            masked = values[f.masked_by] == 0
            values[f.name] = F.when(masked, F.lit(-1).cast(f.kind)).otherwise(parsed)
            checks.append(((~masked) & empty, f.name, "empty"))
            checks.append(((~masked) & parsed.isNull(), f.name, bad_reason))
        else:
            values[f.name] = parsed
            checks.append((empty, f.name, "empty"))
            checks.append((parsed.isNull(), f.name, bad_reason))
    return checks, values


def parse_feed(feed_lines: DataFrame, schema: FeedSchema) -> DataFrame:
    """Parse the lines of one feed into typed columns plus ``reason`` and ``field``.

    Headers (line 1 when the feed has one) and empty lines are skipped; a final
    carriage return is dropped. ``reason`` is NULL for a valid line.
    """
    lines = feed_lines.filter(F.col("file_name").startswith(schema.prefix) & (F.col("line") != ""))
    if schema.header:
        lines = lines.filter(F.col("line_no") != 1)
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    parts = split_fields(text) if schema.quoted else F.split(text, ",", -1)
    staged = lines.select("file_name", "line_no", parts.alias("__parts"))
    checks, values = _field_checks(schema, F.col("__parts"))
    count_ok = F.size("__parts") == len(schema.fields)
    reason = F.when(~count_ok, F.lit("field_count"))
    field = F.when(~count_ok, F.lit(None).cast("string"))
    for cond, name, why in checks:
        reason = reason.when(cond, F.lit(why))
        field = field.when(cond, F.lit(name))
    typed = [F.when(count_ok, v).alias(n) for n, v in values.items()]
    return staged.select("file_name", "line_no", *typed, reason.alias("reason"), field.alias("field"))


def load_feed(feed_lines: DataFrame, schema: FeedSchema) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, rejected lines with reason and field) of one feed."""
    parsed = parse_feed(feed_lines, schema)
    names = [f.name for f in schema.fields]
    valid = parsed.filter(F.col("reason").isNull()).select("file_name", "line_no", *names)
    rejected = parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "field")
    return valid, rejected


def feed_line_errors(feed_lines: DataFrame, feeds=FEEDS) -> DataFrame:
    """Every rejected line of the known feeds with its first failing check."""
    out = None
    for schema in feeds:
        _, rejected = load_feed(feed_lines, schema)
        out = rejected if out is None else out.unionByName(rejected)
    return out


def quarantine_summary(feed_lines: DataFrame, feeds=FEEDS) -> DataFrame:
    """Rejected lines of the known feeds per file, reason and field.

    ``line_count`` counts all lines of the file but its header and empty ones;
    ``feed_date`` is the folder between the second and third slash if it names a date.
    """
    lines = None
    for schema in feeds:
        parsed = parse_feed(feed_lines, schema).select("file_name", "reason", "field")
        lines = parsed if lines is None else lines.unionByName(parsed)
    # One small row for each file and outcome; valid lines have no reason.
    counts = lines.groupBy("file_name", "reason", "field").agg(F.count("*").alias("rejected_count"))
    lines_of = counts.groupBy("file_name").agg(F.sum("rejected_count").alias("line_count"))
    return counts.where("reason is not null").join(lines_of, "file_name").select(
        "file_name", strict_date(F.get(F.split("file_name", "/"), F.lit(2))).alias("feed_date"), "reason", "field",
        "rejected_count", "line_count", (F.col("rejected_count") / F.col("line_count")).alias("rejected_share"))


@dataclass(frozen=True)
class LoadedFeed:
    """What has been loaded of one feed: its typed rows and its rejected lines."""

    rows: DataFrame
    rejected: DataFrame


def load_new_files(feed_lines: DataFrame, schema: FeedSchema, folder: str) -> LoadedFeed:
    """Load the files that ``folder`` doesn't hold yet and return all that it then holds.

    Landed files are immutable. Every call writes a batch of its own: the rejected lines,
    then the names of its files, then the typed rows. Only a batch whose rows are
    complete counts, so one that was interrupted is loaded again, and a rerun over the
    same files adds nothing. Two loads of one feed must not run at the same time.
    """
    spark = feed_lines.sparkSession
    arrived = feed_lines.filter(F.col("file_name").startswith(schema.prefix))
    done = finished_runs(spark, folder, "rows")
    names = [f.name for f in schema.fields]
    if done:
        loaded = spark.read.parquet(*[f"{run}/files" for run in done])
        arrived = arrived.join(loaded, "file_name", "left_anti")
    if not done or arrived.limit(1).count():
        run = f"{folder}/{uuid.uuid4().hex}"
        valid, rejected = load_feed(arrived, schema)
        rejected.write.parquet(f"{run}/rejected")
        arrived.select("file_name").distinct().write.parquet(f"{run}/files")
        valid.write.parquet(f"{run}/rows")
        done.append(run)
    rows, rejected = (spark.read.parquet(*[f"{run}/{part}" for run in done]) for part in ("rows", "rejected"))
    return LoadedFeed(rows.select("file_name", "line_no", *names), rejected)
