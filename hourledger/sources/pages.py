"""Read the record store's raw JSON pages into typed records in scan order.

A *fetch* is one response to a page request. A page may have been fetched several times, and any
fetch may have failed or been truncated. Only the latest readable fetch of each page is used.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from hourledger.entities import ENTITIES, NOTES, Entity
from hourledger.errors import IncompleteScanError
from hourledger.operators.latest import latest
from hourledger.operators.ordering import (
    sort_into_slices,
    apply_split_window,
    sum_before,
)
from hourledger.remote.pacing import RateLimit
from hourledger.remote.tasks import FETCH_SCHEMA, ViewSegment, fetch_stretches
from hourledger.remote.transport import HTTP_OK, Transport
from hourledger.session import run_concurrently, get_task_slots
from hourledger.sources.schemas import SCHEMAS
from hourledger.workspace import new_scratch_path, save

PAGE_KEY = ["entity", "page_no"]

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_WRAPPED_PAGE_SCHEMA = "pages array<struct<records array<string>, offset string>>, seal string, corrupt string"
# Matches the opening quote of a JSON string whose content could be parsed as a JSON object.
_QUOTED_OBJECT_PATTERN = r'([\[,]\s*")(?=\s*[{\\])'
_PAGES_PER_SEGMENT = 1 << 32


def fetch_pages(
    spark: SparkSession,
    transport: Transport,
    path: str,
    pace: RateLimit = RateLimit(),
    attempts: int = 5,
) -> DataFrame:
    """Paginate through both views of a live store and save every fetch to ``path``.

    Each page carries the next page's token, so a segment must be read sequentially. Pages are
    streamed to storage as they arrive, and the transport's segments are read in parallel.
    """
    segments = [
        ViewSegment(entity.name, name, first_page_no=segment_no * _PAGES_PER_SEGMENT)
        for entity in ENTITIES
        for segment_no, name in enumerate(transport.stretches(entity.name) or [None])
    ]
    pace = pace.at_most(min(len(segments), get_task_slots(spark)))
    schedules_path = new_scratch_path(spark, "schedules")
    task = partial(fetch_stretches, transport, segments, pace, attempts, schedules_path)
    fetches = (
        spark.range(pace.writers, numPartitions=pace.writers)
        .mapInArrow(task, FETCH_SCHEMA)
        .withColumnsRenamed({"sent_at": "fetched_at", "reply": "body"})
        .withColumn("fetch_id", F.monotonically_increasing_id())
    )
    return save(fetches.select(*SCHEMAS["dest_pages"].names), path)


def parse_fetches(fetches: DataFrame) -> DataFrame:
    """Parse each body, adding ``problem`` (null if readable), JSON ``records`` and ``next_token``."""
    # Spark stops parsing after the first JSON value, so wrap the body to detect trailing content.
    # A body cannot forge the end of the wrapper, since it cannot contain its own checksum.
    checksum = F.sha1("body")
    wrapped_body = F.concat(
        F.lit('{"pages":['), "body", F.lit('],"seal":"'), checksum, F.lit('"}')
    )
    parsed_df = fetches.withColumn(
        "parsed",
        _evaluate_once(
            F.from_json(wrapped_body, _WRAPPED_PAGE_SCHEMA, _STRICT_JSON_OPTIONS)
        ),
    )
    page = F.get("parsed.pages", 0)
    is_wrapper_intact = (F.col("parsed.seal") == checksum) & F.col(
        "parsed.corrupt"
    ).isNull()
    is_well_formed = is_wrapper_intact & (F.size("parsed.pages") == 1)
    problem = (
        F.when(F.col("http_status").isNull(), "no_reply")
        .when(F.col("http_status") != HTTP_OK, "error_status")
        .when(F.col("body").isNull(), "no_body")
        .when(~is_well_formed.eqNullSafe(True), "malformed")
        .when(page["records"].isNull(), "no_records")
    )
    records = _drop_quoted_objects(page["records"])
    return parsed_df.withColumns(
        {"problem": problem, "records": records, "next_token": page["offset"]}
    ).drop("parsed")


def is_readable() -> Column:
    return F.col("problem").isNull()


def get_latest_readable_fetches(fetches: DataFrame) -> DataFrame:
    """Return the ``fetch_id`` and JSON ``records`` of each page's latest readable fetch."""
    readable_df = parse_fetches(fetches).filter(is_readable())
    return latest(
        readable_df.select(*PAGE_KEY, "fetch_id", "records"), PAGE_KEY, ["fetch_id"]
    )


def filter_synced_entities(fetches: DataFrame) -> DataFrame:
    return fetches.filter(F.col("entity").isin([entity.name for entity in ENTITIES]))


def record_schema(entity: Entity) -> StructType:
    """Return the JSON schema of one of the entity's records, as used in pages and write requests."""
    table_schema = SCHEMAS[entity.table]
    fields = StructType()
    for field in (*entity.fields, NOTES):
        data_type = table_schema[field.column].dataType
        fields.add(field.label, ArrayType(data_type) if field.is_link else data_type)
    return StructType().add("id", StringType()).add("fields", fields)


def parse_records(df: DataFrame, json_col: str) -> DataFrame:
    """Replace ``json_col`` with typed columns, parsed using the schema of the row's ``entity``.

    The key and name become ``record_key`` and ``name``. Values of the wrong JSON type become null,
    except that numbers are read as text in string columns.
    """
    entity_structs = []
    candidates_by_column = defaultdict(list)
    for entity in ENTITIES:
        parsed_json = F.from_json(json_col, record_schema(entity), _STRICT_JSON_OPTIONS)
        entity_structs.append(
            F.when(F.col("entity") == entity.name, parsed_json).alias(entity.name)
        )
        record = F.col("parsed")[entity.name]
        candidates_by_column["record_id"].append(record["id"])
        for field in (*entity.fields, NOTES):
            value = record["fields"][field.label]
            name = entity.common_names.get(field.column, field.column)
            candidates_by_column[name].append(
                F.get(value, 0) if field.is_link else value
            )
    parsed_df = df.withColumn("parsed", _evaluate_once(F.struct(*entity_structs)))
    typed_columns = {
        name: F.coalesce(*candidates)
        for name, candidates in candidates_by_column.items()
    }
    return parsed_df.withColumns(typed_columns).drop(json_col, "parsed")


def to_destination_table(records: DataFrame, entity: Entity) -> DataFrame:
    """Convert parsed, positioned ``records`` to the entity's table. A null id gives a null key."""
    entity_columns = {
        entity.key: F.when(F.col("record_id").isNotNull(), F.col("record_key")),
        entity.name_column: F.col("name"),
    }
    entity_records = records.filter(F.col("entity") == entity.name)
    return entity_records.withColumns(entity_columns).select(
        *SCHEMAS[entity.table].names
    )


@dataclass(frozen=True)
class Scan:
    """A stored scan of both views.

    ``records`` has the ``parse_records`` columns plus ``entity``, ``page_no`` and ``scan_pos``.
    ``faults`` lists the pages that are ``lost`` (no readable fetch) or where the chain is
    ``broken`` (the next token leads to no further page).
    """

    records: DataFrame
    quarantine: DataFrame
    faults: DataFrame

    def of(self, entity: Entity) -> DataFrame:
        """Return one entity's records as a destination table."""
        return to_destination_table(
            self.records.withColumn("in_view", F.lit(True)), entity
        )

    def require_complete(self) -> None:
        if faults := self.faults.take(5):
            details = ", ".join(
                f"{row.entity} page {row.page_no} is {row.fault}" for row in faults
            )
            raise IncompleteScanError(f"the store was not read whole: {details}")


def ingest_scan(fetches: DataFrame, folder: str) -> Scan:
    """Save the fetched records to ``folder``, partitioned by entity, and quarantine unreadable fetches.

    Each body is parsed once. Pages are deduplicated and numbered using only the narrow columns of
    the saved result, so their records are shuffled at most once.
    """
    parsed_fetches = save_parsed_fetches(fetches, folder, *PAGE_KEY)
    pages = select_fetch_per_page(parsed_fetches, *PAGE_KEY)
    return save_scan_records(
        parsed_fetches,
        _assign_page_offsets(pages),
        _find_pagination_faults(pages),
        folder,
    )


def extract_raw_records(fetches: DataFrame, folder: str) -> DataFrame:
    """Return the same records as ``ingest_scan``, but as unparsed JSON in ``record``."""
    parsed_fetches = save_parsed_fetches(fetches, folder, *PAGE_KEY)
    _quarantine_unreadable(parsed_fetches, folder)
    return _explode_page_records(
        parsed_fetches,
        _assign_page_offsets(select_fetch_per_page(parsed_fetches, *PAGE_KEY)),
    )


def save_parsed_fetches(fetches: DataFrame, folder: str, *key_cols: str) -> DataFrame:
    """Save each fetch with its ``key_cols`` and either its ``records`` or its ``problem``."""
    parsed_fetches = parse_fetches(filter_synced_entities(fetches)).select(
        *key_cols,
        "fetch_id",
        "page_token",
        "next_token",
        "http_status",
        "problem",
        F.size("records").alias("size"),
        F.when(is_readable(), F.col("records")).alias("records"),
        F.when(~is_readable(), F.col("body")).alias("body"),
    )
    return save(parsed_fetches, f"{folder}/fetches")


def select_fetch_per_page(parsed_fetches: DataFrame, *key_cols: str) -> DataFrame:
    """Return the ``fetch_id``, ``size`` and tokens of each page's latest readable fetch, or nulls."""
    readable_fetch_id = F.when(is_readable(), F.col("fetch_id"))
    value_cols = [
        name for name in ("size", "page_token", "next_token") if name not in key_cols
    ]
    return parsed_fetches.groupBy(*key_cols).agg(
        F.max(readable_fetch_id).alias("fetch_id"),
        *(F.max_by(name, readable_fetch_id).alias(name) for name in value_cols),
    )


def save_scan_records(
    parsed_fetches: DataFrame, pages: DataFrame, faults: DataFrame, folder: str
) -> Scan:
    """Save the records of ``pages(fetch_id, page_no, first_pos)``; quarantine unreadable fetches."""

    def save_records() -> DataFrame:
        typed_records = parse_records(
            _explode_page_records(parsed_fetches, pages), "record"
        )
        return save(typed_records, f"{folder}/records", "entity")

    saved_dfs = run_concurrently(
        pages.sparkSession,
        save_records,
        lambda: _quarantine_unreadable(parsed_fetches, folder),
    )
    return Scan(*saved_dfs, faults)


def _quarantine_unreadable(parsed_fetches: DataFrame, folder: str) -> DataFrame:
    return save(
        parsed_fetches.filter(~is_readable()).drop("size", "records"),
        f"{folder}/quarantine",
    )


def _find_pagination_faults(pages: DataFrame) -> DataFrame:
    """Find lost pages and pages whose ``next_token`` matches no readable page's ``page_token``."""
    is_lost = F.col("fetch_id").isNull()
    request_token = F.struct(
        F.col("page_token").alias("token"), F.lit(True).alias("answered")
    )
    next_token = F.struct(
        F.col("next_token").alias("token"), F.lit(False).alias("answered")
    )
    fault = F.when(F.col("token").isNull(), "lost").otherwise("broken")
    return (
        pages.select(
            *PAGE_KEY, "fetch_id", F.inline(F.array(request_token, next_token))
        )
        .filter(F.col("token").isNotNull() | (is_lost & ~F.col("answered")))
        .groupBy("entity", "token", F.when(is_lost, F.col("page_no")))
        .agg(F.min("page_no").alias("page_no"), F.bool_or("answered").alias("answered"))
        .filter(~F.col("answered"))
        .select(*PAGE_KEY, fault.alias("fault"))
    )


def _assign_page_offsets(pages: DataFrame) -> DataFrame:
    readable_pages = pages.select(*PAGE_KEY, "fetch_id", "size").dropna()
    return apply_split_window(
        sort_into_slices(readable_pages, *PAGE_KEY),
        "entity",
        first_pos=sum_before(F.col("size")),
    )


def _explode_page_records(parsed_fetches: DataFrame, pages: DataFrame) -> DataFrame:
    page_offsets = pages.select("fetch_id", "page_no", "first_pos").dropna()
    selected_fetches = parsed_fetches.select("entity", "fetch_id", "records").join(
        page_offsets, "fetch_id"
    )
    return selected_fetches.select(
        "*", F.posexplode("records").alias("place", "record")
    ).select(
        "entity",
        (F.col("first_pos") + F.col("place")).alias("scan_pos"),
        "page_no",
        "record",
    )


def _drop_quoted_objects(records: Column) -> Column:
    """Null out string elements containing JSON, which look like records once Spark unquotes them.

    The rare body that may contain one is parsed again with those strings prefixed to invalidate them.
    """
    reparsed = F.from_json(
        F.regexp_replace("body", _QUOTED_OBJECT_PATTERN, "$1-"), "records array<string>"
    )
    objects = F.zip_with(
        records,
        reparsed["records"],
        lambda record, probe: F.when(probe.startswith("{"), record),
    )
    return F.when(F.col("body").rlike(_QUOTED_OBJECT_PATTERN), objects).otherwise(
        records
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that Spark cannot inline it into downstream filters."""
    return F.explode(F.array(expr))
