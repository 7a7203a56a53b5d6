"""The raw zone: one JSON envelope per depot, run date and entity.

An envelope is stored at `<depot_id>/raw/<entity>/<YYYY-MM-DD>/<entity>.json` and contains `entity`,
`extraction_date`, `ingestion_timestamp`, `record_count` and the `records` array. The zone is
either a directory of these files or a table with one row per landed file. Both are read as
*landings*: `file_id` (higher is newer), `path`, `body`, and the envelope key parsed from the path.

Bodies are parsed in the task that reads them and are never shuffled. To use a subset of landings,
parse them all and pass the records through `filter_by_files`.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.json_text import get_last_field, parse_array
from waybill.functions.parsing import parse_date
from waybill.operators.frames import Dates, literal_rows, on_dates
from waybill.operators.joins import skew_join
from waybill.schemas import (
    DEPOT_RUN,
    DIMENSIONS,
    ENTITIES,
    ENTITY_NAMES,
    RUN_DATE,
    Entity,
)
from waybill.sources.folders import Folder, materialize
from waybill.sources.named_files import list_entries, with_bodies

ENVELOPE_KEY = [*DEPOT_RUN, "entity"]

_ENVELOPE_PATH_PATTERN = rf"^[^/]+/raw/({'|'.join(ENTITY_NAMES)})/[^/]+/\1\.json\z"

# Depot IDs that are not valid directory names, such as `..` or `a/b`, map to `_escaped/x<hex>`.
# That is one level deeper than a regular depot directory, so the paths cannot collide.
_ESCAPED = "_escaped"
_INVALID_FOLDER_NAME_PATTERN = r"^\.{0,2}\z|[/\x00]"

# Maximum number of dates to include in the path filter pushed down to the scan.
_MAX_DATES_IN_SCAN_FILTER = 31


def envelope_path() -> Column:
    """Build the path for a row's envelope key, escaping the depot ID to prevent path traversal."""
    depot_id = F.col("depot_id")
    run_date = F.col(RUN_DATE).cast("string")
    escaped_dir = F.concat(F.lit(f"{_ESCAPED}/x"), F.hex(depot_id))
    depot_dir = F.when(
        depot_id.rlike(_INVALID_FOLDER_NAME_PATTERN), escaped_dir
    ).otherwise(depot_id)
    return F.concat_ws(
        "/",
        depot_dir,
        F.lit("raw"),
        "entity",
        run_date,
        F.concat("entity", F.lit(".json")),
    )


def with_envelope_key(files_df: DataFrame, path: Column | str = "path") -> DataFrame:
    """Add `depot_id`, `entity` and the run date from the path; null for non-envelope paths."""
    segments = F.when(F.rlike(path, F.lit(_ENVELOPE_PATH_PATTERN)), F.split(path, "/"))
    return files_df.withColumns(
        {
            "depot_id": segments[0],
            "entity": segments[2],
            RUN_DATE: parse_date(segments[3]),
        }
    )


def read_landings(
    spark: SparkSession,
    source: DataFrame | str,
    dates: Dates = None,
    entities: Sequence[str] = ENTITY_NAMES,
) -> DataFrame:
    """Read envelopes from a table of landed files or a directory, skipping non-envelope paths."""
    if not isinstance(source, DataFrame):
        return with_bodies(
            _repartition_for_io(list_folder(spark, source, dates, entities)), source
        )
    path = F.col("path")
    files_df = source.select("file_id", "path", "body")
    files_df = files_df.filter(
        reduce(or_, (path.endswith(f"/{name}.json") for name in entities))
    )
    if dates and len(dates) <= _MAX_DATES_IN_SCAN_FILTER:
        files_df = files_df.filter(
            reduce(or_, (path.contains(f"/{day}/") for day in dates))
        )
    return on_dates(
        with_envelope_key(files_df).filter(F.col(RUN_DATE).isNotNull()), dates
    )


def list_folder(
    spark: SparkSession,
    root: str,
    dates: Dates = None,
    entities: Sequence[str] = ENTITY_NAMES,
) -> DataFrame:
    """List the landings in a directory without their bodies; `file_id` is the modification time.

    Executors list one level at a time, descending only into the given entities and dates.
    """
    if not Folder(spark, root).exists():
        raise FileNotFoundError(f"no raw zone at {root}")

    def build_child_paths(dirs_df: DataFrame, names: Collection[str]) -> DataFrame:
        name = F.explode(F.lit(list(names)).cast("array<string>")).alias("name")
        return dirs_df.select("path", name).select(
            F.concat_ws("/", "path", "name").alias("path")
        )

    roots_df = literal_rows(spark, [[""], [_ESCAPED]], "path string")
    depot_dirs_df = _repartition_for_io(
        list_entries(roots_df, root).filter("not is_file")
    )
    entity_dirs_df = build_child_paths(
        depot_dirs_df, [f"raw/{name}" for name in entities]
    )
    if dates is None:
        date_dirs_df = _repartition_for_io(
            list_entries(entity_dirs_df, root).filter("not is_file")
        )
    else:
        date_dirs_df = build_child_paths(entity_dirs_df, set(map(str, dates)))
    files_df = (
        list_entries(date_dirs_df, root)
        .filter("is_file")
        .selectExpr("modified as file_id", "path")
    )

    stripped_path = F.regexp_replace("path", f"^{_ESCAPED}/(?=x)", "")
    decoded_id = F.unhex(F.substr("depot_id", F.lit(2))).cast("string")
    depot_id = F.when(stripped_path == F.col("path"), F.col("depot_id")).otherwise(
        decoded_id
    )
    return materialize(
        with_envelope_key(files_df, stripped_path)
        .withColumn("depot_id", depot_id)
        .dropna()
    )


def _repartition_for_io(df: DataFrame) -> DataFrame:
    """Repartition to parallelize per-row file system I/O, which pays off even for a few rows."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def filter_by_files(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Keep only the rows that come from a landing in `files_df`."""
    join_keys = [
        column for column in [*ENVELOPE_KEY, "file_id"] if column in df.columns
    ]
    return skew_join(df, files_df.select(*join_keys), join_keys, "left_semi").select(
        *df.columns
    )


def current_files(landings_df: DataFrame) -> DataFrame:
    """Return the envelope key and `file_id` of the latest landing for each path."""
    return landings_df.groupBy(*ENVELOPE_KEY).agg(F.max("file_id").alias("file_id"))


def first_files(landings_df: DataFrame) -> DataFrame:
    """Return the envelope key and `file_id` of the earliest landing for each path."""
    return landings_df.groupBy(*ENVELOPE_KEY).agg(F.min("file_id").alias("file_id"))


def filter_relanded_runs(landings_df: DataFrame) -> DataFrame:
    """Return all landings of the runs in which any path landed more than once."""
    relanded_df = landings_df.groupBy(*ENVELOPE_KEY).count().filter(F.col("count") > 1)
    return skew_join(landings_df, relanded_df, DEPOT_RUN, "left_semi")


def explode_records(files_df: DataFrame, record_type: str) -> DataFrame:
    """Explode `records` into rows with the file's metadata, a 1-based `record_no` and `record`.

    A body that is not a valid JSON object with a `records` array produces no rows.
    """
    return _explode_with_record_no(
        files_df, parse_array(F.col("body"), "records", record_type)
    )


def _explode_with_record_no(files_df: DataFrame, records: Column) -> DataFrame:
    exploded_df = files_df.select(
        "*", F.posexplode(records).alias("record_no", "record")
    ).drop("body")
    return exploded_df.withColumn("record_no", F.col("record_no") + 1)


def parse_records(files_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse an entity's records into its declared fields as strings; missing fields are null."""
    records_df = explode_records(
        files_df.filter(F.col("entity") == entity.name), _struct_ddl(entity)
    )
    return records_df.select("file_id", "record_no", *DEPOT_RUN, "record.*")


def parse_records_ignore_case(files_df: DataFrame, entity: Entity) -> DataFrame:
    """Like `parse_records`, but match field names case-insensitively, using the last match."""
    records_df = explode_records(
        files_df.filter(F.col("entity") == entity.name), "map<string, string>"
    )
    fields = [
        get_last_field(F.col("record"), name, True).alias(name)
        for name in entity.columns
    ]
    return records_df.select("file_id", "record_no", *DEPOT_RUN, *fields)


def parse_all_records(files_df: DataFrame, array_field: str = "records") -> DataFrame:
    """Parse each body once and return the records of all entities, one column per declared field.

    Sources are known to vary the case of dimension attribute names, so those are matched
    case-insensitively to avoid loading them as nulls.
    """

    def parse_values(entity: Entity) -> Column:
        is_dimension = entity in DIMENSIONS

        def get_field(record: Column, name: str) -> Column:
            return (
                get_last_field(record, name, name != entity.key)
                if is_dimension
                else record[name]
            )

        record_type = "map<string, string>" if is_dimension else _struct_ddl(entity)
        records = parse_array(F.col("body"), array_field, record_type)
        return F.transform(
            records, lambda r: F.array(*(get_field(r, name) for name in entity.columns))
        )

    def select_by_entity(exprs: dict[Entity, Column]) -> Column:
        return F.coalesce(
            *(F.when(F.col("entity") == e.name, expr) for e, expr in exprs.items())
        )

    def extract_column(name: str) -> Column:
        matching_entities = [entity for entity in ENTITIES if name in entity.columns]
        return select_by_entity(
            {e: F.col("record")[e.columns.index(name)] for e in matching_entities}
        )

    records_df = _explode_with_record_no(
        files_df,
        select_by_entity({entity: parse_values(entity) for entity in ENTITIES}),
    )
    column_names = dict.fromkeys(name for entity in ENTITIES for name in entity.columns)
    return records_df.withColumns(
        {name: extract_column(name) for name in column_names}
    ).drop("record")


def _struct_ddl(entity: Entity) -> str:
    return f"struct<{', '.join(f'`{name}` string' for name in entity.columns)}>"
