"""Read registry CSV files, whose all-string schemas vary and share only the project key."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.codes import registry_cui
from erario.functions.csv_text import field_at
from erario.functions.text import SPACES, text_array
from erario.operators.control import collect_small_table
from erario.operators.reuse import with_column_computed_once
from erario.sources.csv_files import CsvFiles, is_header, with_fields

KEY_COLUMN = "CODIGO_UNICO"

_TRIMMED_NAME_SQL = f"btrim(written, '{SPACES}')"
_NORMALIZED_HEADER_SQL = f"transform(header, written -> upper({_TRIMMED_NAME_SQL}))"


def trimmed_header() -> Column:
    """Return the trimmed column names in a file's `header`."""
    return F.expr(f"transform(header, written -> {_TRIMMED_NAME_SQL})")


def normalized_header() -> Column:
    """Return the trimmed, uppercased column names in a file's `header`."""
    return F.expr(_NORMALIZED_HEADER_SQL)


def key_position() -> Column:
    """Return the 1-based position of the first project key column in `header`; null if missing."""
    return F.nullifzero(F.array_position(normalized_header(), KEY_COLUMN)).cast("int")


def column_keys() -> Column:
    """Return keys that match `header` columns across files: `NAME#1`, `NAME#2` for a duplicate."""
    preceding_others_sql = "size(array_remove(slice(cleaned, 1, place + 1), name))"
    keys_sql = f"transform(cleaned, (name, place) -> concat_ws('#', name, place + 1 - {preceding_others_sql}))"
    # Bind the header to a lambda argument so it is normalized once rather than once per column.
    return F.expr(
        f"transform(array({_NORMALIZED_HEADER_SQL}), cleaned -> {keys_sql})[0]"
    )


@dataclass(frozen=True)
class SourceLayout:
    """The union of columns across a source's files, mapping `column_keys` to trimmed names."""

    columns: dict[str, str]

    @property
    def is_keyed(self) -> bool:
        """Whether every file has the project key. If not, `columns` is empty."""
        return bool(self.columns)

    def spread(self, records: DataFrame) -> DataFrame:
        """Expand `fields` into this layout's columns by `column_keys`; missing columns are null."""
        lookup_sql = "key -> get(fields, int(array_position(column_keys, key) - 1))"
        values_sql = ", ".join(
            f"aligned[{index}]" for index in range(len(self.columns))
        )
        return (
            records.withColumn("wanted", text_array(self.columns))
            .selectExpr(f"transform(wanted, {lookup_sql}) AS aligned")
            .selectExpr(f"inline(array(struct({values_sql})))")
            .toDF(*self.columns.values())
        )


def infer_source_layouts(headers: DataFrame) -> dict[str, SourceLayout]:
    """Infer each source's layout, ordering columns by first appearance.

    `headers` holds the header rows from `extract_keyed_rows`. Column names are not collected from
    files without the key: such a file may be headerless, so its first record could be data.
    """
    columns = F.arrays_zip(column_keys().alias("key"), trimmed_header().alias("name"))
    keyed_header = F.when(F.isnotnull("key_position"), F.col("header")).alias("header")
    column_rows = collect_small_table(
        headers.groupBy("source_name", keyed_header)
        .agg(F.min("file_id").alias("file_id"))
        .select("*", F.posexplode_outer(columns))
        .groupBy("source_name", "col.key")
        .agg(F.min(F.struct("file_id", "pos", "col.name")).alias("first"))
    )
    layouts = {row.source_name: SourceLayout({}) for row in column_rows}
    sources_missing_key = {row.source_name for row in column_rows if row.key is None}
    valid_rows = (
        row for row in column_rows if row.source_name not in sources_missing_key
    )
    for row in sorted(valid_rows, key=lambda row: row.first):
        layouts[row.source_name].columns[row.key] = row.first.name
    return layouts


def extract_keyed_rows(files: CsvFiles, **per_file_columns: Column) -> DataFrame:
    """Return the files' `rows` with the original key, `raw_key`, and the `cui` parsed from it.

    Only the key field is extracted, so callers can filter records before parsing the other fields.
    """
    rows = files.rows(key_position=key_position(), **per_file_columns)
    keyed_rows = with_column_computed_once(
        rows, "raw_key", field_at("record", F.col("key_position"))
    )
    return keyed_rows.withColumn("cui", registry_cui("raw_key"))


def cells(files: CsvFiles) -> DataFrame:
    """Return one row per non-empty field that has a header column, preserving its raw value."""
    records = with_fields(
        extract_keyed_rows(files, column_names=trimmed_header()).filter(~is_header())
    )
    fields = records.select("*", F.posexplode("fields").alias("position", "cell_value"))
    position = F.col("position")
    return fields.filter(
        F.isnotnull("cell_value") & (position < F.size("column_names"))
    ).select(
        "file_id",
        "source_name",
        F.col("record_no").cast("long"),
        (position + 1).alias("column_no"),
        F.get("column_names", position).alias("column_name"),
        "cell_value",
        "cui",
    )
