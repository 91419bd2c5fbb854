"""CSV drops: whole files stored one per row (file_key, landed_at, content), and
CSV files of any size at a path.

Records and fields are cut by regular expressions inside Spark's own
expressions. Columns are bound by header name: order does not matter, unknown
columns are ignored and a column missing from the header reads as null.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.functions import missing_to_null
from cartwright.model import EXPORT_COLUMNS, ID_COLUMNS, INT_COLUMNS, RAW_LINE_SCHEMA

QUARANTINE_SCHEMA = "file_key string, record_no bigint, fields int, header_fields int, landed_at timestamp_ntz"

# A record ends at a CRLF outside quotes. Possessive quantifiers never go back,
# so neither time nor stack grows with the length of a field.
_RECORD = r'((?:[^"\r]++|"(?:[^"]++|"")*+"|\r(?!\n)|")*+)(?:\r\n|\z)'
# A field follows a comma; the caller puts one before the first field.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def _fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)


def _unquoted(field: Column) -> Column:
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inner).otherwise(field)


def split_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the files at a path or in folders below it, read in splits: file_key, landed_at,
    split (its first byte), place (rising within a split), text and quotes,
    the number of quotes in the split up to the end of the line."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file_key"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("text"),
    )
    count = F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))
    return lines.withColumn("quotes", F.sum(count).over(Window.partitionBy("file_key", "split").orderBy("place")))


def _before(c: str) -> Column:
    """Sum of ``c`` over the earlier splits of a file."""
    earlier = Window.partitionBy("file_key").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(c).over(earlier), F.lit(0))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of the CSV files at a path, with their file's header: file_key,
    landed_at, header, record_no (from 1) and record.

    A record ends at a line break outside quotes: at CRLF, or at a line feed in
    files without any CRLF. Splits are read in parallel. Only their totals are
    added up per file, to tell where quotes are open and to number records.
    """
    key = ["file_key", "split"]
    lines = split_lines(spark, path)
    splits = lines.groupBy(key).agg(F.max("quotes").alias("n"), F.max(F.col("text").endswith("\r")).alias("crlf"))
    whole = Window.partitionBy("file_key")
    splits = splits.select(
        *key, _before("n").alias("quotes_before"), F.sum("n").over(whole).alias("all_quotes"), F.max("crlf").over(whole).alias("crlf")
    )
    seen = F.col("quotes") + F.col("quotes_before")
    # A last quote that nothing closes is plain text.
    outside = (seen % 2 == 0) | (seen == F.col("all_quotes"))
    ends = (outside & (~F.col("crlf") | F.col("text").endswith("\r"))).cast("bigint")
    lines = lines.join(splits, key).withColumn("ends", ends)
    breaks = lines.groupBy(key).agg(F.sum("ends").alias("n")).select(*key, _before("n").alias("records_before"))
    within = F.sum("ends").over(Window.partitionBy(key).orderBy("place")) - F.col("ends")
    numbered = lines.withColumn("within", within).join(breaks, key)
    parts = F.array_sort(F.collect_list(F.struct("split", "place", "text")))
    records = numbered.groupBy("file_key", (F.col("within") + F.col("records_before")).alias("record_no")).agg(
        F.first("landed_at").alias("landed_at"), F.first("crlf").alias("crlf"), F.array_join(parts["text"], "\n").alias("record")
    )
    ended = F.col("crlf") & F.col("record").endswith("\r")
    record = F.when(ended, F.substring("record", F.lit(1), F.length("record") - 1)).otherwise(F.col("record"))
    records = records.withColumn("record", record).drop("crlf")
    headers = records.where("record_no = 0").select("file_key", F.transform(_fields(F.col("record")), _unquoted).alias("header"))
    return records.where("record_no > 0").join(headers, "file_key")


def parse_drops(drops: DataFrame) -> DataFrame:
    """Every record of every drop, as ``parse_records`` returns them."""
    records = F.regexp_extract_all("content", F.lit(_RECORD), 1)
    # The pattern also matches the nothing that follows the last line break.
    files = drops.select("file_key", "landed_at", records.alias("records")).select(
        "file_key",
        "landed_at",
        F.transform(_fields(F.get("records", F.lit(0))), _unquoted).alias("header"),
        F.slice("records", F.lit(2), F.greatest(F.size("records") - 2, F.lit(0))).alias("records"),
    )
    rows = files.select("file_key", "landed_at", "header", F.posexplode("records").alias("place", "record"))
    return parse_records(rows.withColumn("record_no", F.col("place") + 1))


def parse_records(records: DataFrame) -> DataFrame:
    """Records cut into fields: file_key, landed_at, record_no (1-based,
    malformed ones counted), field counts and the 29 export columns as text,
    null in records whose field count differs from the header's."""
    rows = records.withColumn("values", F.when(F.col("record") == "", F.array()).otherwise(_fields(F.col("record"))))
    # All values are cleaned by one expression: one per column would make more
    # generated code than Java accepts.
    clean = F.transform("values", lambda field: missing_to_null(_unquoted(field)))
    rows = rows.withColumn("clean", F.when(F.size("values") == F.size("header"), clean))
    rows = rows.withColumn("places", F.array(*(F.array_position("header", c) for c in EXPORT_COLUMNS)).cast("array<int>"))

    def value(i: int) -> Column:
        # The place is 0, and the value null, for a column that the header lacks.
        return F.get("clean", F.get("places", F.lit(i)) - 1)

    return rows.select(
        "file_key",
        "landed_at",
        F.col("record_no").cast("bigint").alias("record_no"),
        F.size("values").alias("fields"),
        F.size("header").alias("header_fields"),
        *[value(i).alias(c) for i, c in enumerate(EXPORT_COLUMNS)],
    )


def scan_drops(drops: DataFrame) -> DataFrame:
    """Well-formed records (as many fields as the header) as text columns,
    missing-value text mapped to null."""
    parsed = parse_drops(drops)
    return parsed.where(F.col("fields") == F.col("header_fields")).select(
        "file_key", "record_no", *EXPORT_COLUMNS
    )


def malformed_records(drops: DataFrame) -> DataFrame:
    """Records whose field count differs from the header's, with file and record number."""
    return parse_drops(drops).where(F.col("fields") != F.col("header_fields")).select(
        "file_key", "record_no", "fields", "header_fields"
    )


def replace_fields(drops: DataFrame, places: DataFrame, columns: list[str]) -> DataFrame:
    """The drops with empty fields for ``columns`` in the records that ``places``
    (file_key, record_no) lists; all other text stays as it is."""
    texts = F.regexp_extract_all("content", F.lit(_RECORD), 1)
    files = drops.withColumn("records", texts)
    # Without a last line break, the nothing after it is no record.
    ended = F.col("content").endswith("\r\n") | (F.col("content") == "")
    count = F.size("records") - F.when(ended, 0).otherwise(1)
    files = files.withColumn("records", F.slice("records", F.lit(1), count))
    header = F.transform(_fields(F.get("records", F.lit(0))), _unquoted)
    changed = F.transform(header, lambda name: name.isin(*columns))
    rows = files.select("file_key", changed.alias("changed"), F.posexplode("records").alias("record_no", "record"))
    found = rows.join(places.withColumn("listed", F.lit(True)), ["file_key", "record_no"], "left")
    fields = F.transform(_fields(F.col("record")), lambda field, i: F.when(F.get("changed", i), "").otherwise(field))
    record = F.when(F.col("listed"), F.array_join(fields, ",")).otherwise(F.col("record"))
    # A drop is one value, so its records fit one row again.
    parts = F.array_sort(F.collect_list(F.struct("record_no", record.alias("record"))))
    contents = found.groupBy("file_key").agg(F.array_join(parts["record"], "\r\n").alias("content"))
    return drops.drop("content").join(contents, "file_key").select(*drops.columns)


def _integer(c: str, type_: str):
    t = F.col(c)
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast(type_))


def as_flat_lines(parsed: DataFrame) -> DataFrame:
    """Parsed well-formed records in the landed line layout."""
    cols = []
    for c in EXPORT_COLUMNS:
        if c in ID_COLUMNS:
            cols.append(_integer(c, "bigint").alias(c))
        elif c in INT_COLUMNS:
            cols.append(_integer(c, "int").alias(c))
        else:
            cols.append(F.col(c))
    return parsed.where(F.col("fields") == F.col("header_fields")).select(
        *cols,
        F.col("file_key").alias("src_file"),
        F.col("record_no").alias("src_row"),
        F.col("landed_at"),
    )


class Landing:
    """Lines of landed CSV drops, with the records that could not be read.

    Every run writes to a folder of its own: the files it took, their lines and their
    malformed records. A marker written last makes the folder part of the tables. A
    run that stops before leaves nothing that readers see, and the next run takes the
    same files again.
    """

    TABLES = {"files": "file_key string", "lines": RAW_LINE_SCHEMA, "malformed": QUARANTINE_SCHEMA}

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def runs(self) -> list[str]:
        """Folders of the finished runs."""
        marked = self._files.globStatus(self._path(f"{self.root}/*/_LANDED"))
        return sorted(m.getPath().getParent().toString() for m in marked or [])

    def read(self, table: str) -> DataFrame:
        """``files``, ``lines`` or ``malformed`` of all finished runs."""
        return self._read(table, self.runs())

    def _read(self, table: str, runs: list[str]) -> DataFrame:
        schema = self.TABLES[table]
        return self.spark.read.schema(schema).parquet(*(f"{r}/{table}" for r in runs)) if runs else self.spark.createDataFrame([], schema)

    def _finish(self, run: str) -> None:
        self._files.create(self._path(f"{run}/_LANDED")).close()

    def land(self, drops: DataFrame) -> DataFrame:
        """Land the drops whose file has not landed yet; returns their lines."""
        run = f"{self.root}/{uuid.uuid4().hex}"
        drops.join(self.read("files"), "file_key", "left_anti").select("file_key").write.parquet(f"{run}/files")
        parsed = parse_drops(drops.join(self._read("files", [run]), "file_key", "left_semi")).persist()
        try:
            as_flat_lines(parsed).write.parquet(f"{run}/lines")
            broken = parsed.where(F.col("fields") != F.col("header_fields"))
            broken.select("file_key", "record_no", "fields", "header_fields", "landed_at").write.parquet(f"{run}/malformed")
        finally:
            parsed.unpersist()
        self._finish(run)
        return self._read("lines", [run])


_INT_RE = r"^-?[0-9]+\z"
_NUM_RE = r"^-?[0-9]+(\.[0-9]+)?\z"
_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def infer_types(scanned: DataFrame, columns: list[str] = EXPORT_COLUMNS) -> DataFrame:
    """Infer a type per column over non-null values in one pass: 'bigint'
    when every value is a 64-bit integer, else 'double' for decimal numbers,
    else 'date' for 'YYYY-MM-DD', else 'timestamp' when a time may follow,
    else 'string' (also for a column with no values)."""
    long = scanned.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in columns])).alias("p")
    ).where(F.col("p.v").isNotNull())
    v = F.col("p.v")
    is_int = v.rlike(_INT_RE) & v.try_cast("bigint").isNotNull()
    is_num = v.rlike(_NUM_RE)
    is_date = v.rlike(_DATE_RE) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    is_ts = v.rlike(_TS_RE) & F.coalesce(
        F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss")), F.to_timestamp(F.try_to_date(v, "yyyy-MM-dd"))
    ).isNotNull()
    per = long.groupBy(F.col("p.c").alias("column_name")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_int).alias("ints"),
        F.count_if(is_num).alias("nums"),
        F.count_if(is_date).alias("dates"),
        F.count_if(is_ts).alias("stamps"),
    )
    names = scanned.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    j = F.broadcast(names).join(per, "column_name", "left")
    n = F.col("n")
    t = (
        F.when(n.isNull() | (n == 0), "string")
        .when(F.col("ints") == n, "bigint")
        .when(F.col("nums") == n, "double")
        .when(F.col("dates") == n, "date")
        .when(F.col("stamps") == n, "timestamp")
        .otherwise("string")
    )
    return j.select("column_name", t.alias("inferred_type"))
