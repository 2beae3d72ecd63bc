"""Structured Streaming over captures: incremental table merges and the listing snapshot.

Captures are read as a stream with their declared schema and processed in
micro-batches with ``foreachBatch``; Spark's checkpoint records which files
were merged, so a restart continues where it stopped and a replayed batch is
harmless:

* Each batch's pages go through the HTML stage once.  Of the extracted rows
  (product records, options, chart points, reviews, seller links, store counts)
  only winners are kept: the latest record of a name, the first option, review
  or store count of a key, the lowest price of a day.  They are stored with their
  arrival order, so a late capture wins or loses exactly as in one batch run,
  and no batch reads the rows that earlier ones lost.
* Rows that belong to a product are kept under its name.  Those of a name that no
  stored or captured product has yet wait there, and join when the product comes.
* Winners and stored tables are bucketed by the key their merges go through: the
  product name for products, options, prices and reviews, the store URL for
  sales.  A batch replaces only the buckets it touches.  Their new winners are
  staged whole before any old file goes, so a batch repeated after a failure takes
  its own staged copy.  Product ids of new names are hashes of the name, so a
  repeated merge gives every name the same id.
* The listing snapshot is rebuilt only for the category runs a batch
  touched, and only the day partitions whose rows changed are rewritten.

No watermark is used: the stored tables ignore repeated rows of any age.
"""

from __future__ import annotations

import os
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptrail import schemas
from shoptrail.operators import listings as L
from shoptrail.operators import merge as M
from shoptrail.operators import products as P
from shoptrail.operators import reviews as R
from shoptrail.operators import sales as SA
from shoptrail.operators.categories import mark_done
from shoptrail.operators.status import parse_and_label
from shoptrail.plans import ingest as I
from shoptrail.plans.listings import SNAPSHOT_COLUMNS, SNAPSHOT_PARTITIONS, snapshot_rows
from shoptrail.session import accept_repeated_keys, work_dir
from shoptrail.sources.sinks import write_snapshot, write_table
from shoptrail.sources.tables import read_table, table_path

STORED = ("product_info", "option_info", "lowest_price_info", "prd_review_info", "new_prd_sales")
PAGE_KINDS = ("product", "chart", "review", "sellers", "store")


def stream_captures(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Captures as a stream with the declared schema.

    A table stored as one Parquet file is streamed from its folder with a file
    name filter; a folder of part files is streamed directly.
    """
    accept_repeated_keys(spark)
    path = table_path(tables_dir, "captures")
    reader = spark.readStream.schema(schemas.CAPTURES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else (None if "://" in path else path)
    if local is not None and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


def _run_stream(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id:012d}"


def _staging(out: str, batch_id: int) -> str:
    return f"{out}/staging/{batch_id:012d}"


def _mark(spark: SparkSession, path: str) -> None:
    """Note that everything a step writes is complete, so that a repeated batch skips it."""
    write_table(spark.range(1), path)


def _is_marked(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema("id long").parquet(path)
    except AnalysisException:  # the step has not ended yet
        return False
    return True


def _read_state(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """All batches of one extracted-state table (empty with ``schema`` before the first)."""
    path = f"{root}/{name}"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # the folder does not exist before the first batch writes it
        return spark.createDataFrame([], schema)


# -- incremental merge of the five stored tables -------------------------------------


def parse_batch(batch: DataFrame) -> DataFrame:
    """A batch's product, chart, review, seller and store pages, parsed and labelled."""
    pages = batch.where(F.col("kind").isin(*PAGE_KINDS)).select(
        "capture_id", "kind", "status", "body", "url", "captured_at", "product_url", "option_name",
        "chart_range", "tooltips",
    )
    return parse_and_label(pages)


def extract_pages(parsed: DataFrame) -> dict[str, DataFrame]:
    """Compact rows a parsed batch contributes to the stored tables."""
    products = (
        parsed.where(F.col("kind") == "product")
        .drop("product_url", "option_name", "chart_range", "tooltips")
        .withColumn("reject_reason", P.reject_reason())
    )
    accepted = products.where(F.col("reject_reason").isNull())
    ok = F.col("status") == 200
    charts = parsed.where((F.col("kind") == "chart") & ok)
    reviews = R.typed_reviews(R.review_rows(parsed.where((F.col("kind") == "review") & ok)))
    return {
        "product_records": P.records(accepted),
        "product_quarantine": products.where(F.col("reject_reason").isNotNull()).select(
            "capture_id", "url", "captured_at", "status_label", "reject_reason"
        ),
        "options": I.page_options(accepted),
        "points": I.chart_price_points(charts),
        "reviews": reviews.where(F.col("reject_reason").isNull()).select(
            "capture_id", "captured_at", "pos", "name", "user_id", "review_registration_date",
            "review_prd_option", "review_title", "review_text", "review_rate", "review_image",
            "reject_reason",
        ),
        "review_quarantine": reviews.where(F.col("reject_reason").isNotNull()).select(
            "capture_id", "pos", "name", "captured_at", "reject_reason"
        ),
        "links": SA.seller_links(parsed.where((F.col("kind") == "sellers") & ok)),
        "stores": SA.store_sales(parsed.where((F.col("kind") == "store") & ok)),
    }


# Extracted tables of which only winners are kept: the key, and the order in which the first row wins.
FIRST_WINS = {
    "options": (["name", "option_name"], [*I.ARRIVAL, "pos"]),
    "reviews": (["name", *[c for c in R.REVIEW_KEY if c != "prd_id"]], [*I.ARRIVAL, "pos"]),
    "links": (["product_url", "option_name", "seller_url", "day"], I.ARRIVAL),
    "stores": (["url", "capture_date"], I.ARRIVAL),
}


def winners(name: str, rows: DataFrame) -> DataFrame:
    """The rows of an extracted table that can still decide a merge; winners of winners are the same."""
    if name == "product_records":
        values = [c for c in rows.columns if c not in ("name", "bucket")]
        latest = F.max_by(F.struct(*values), F.struct(*I.ARRIVAL)).alias("latest")
        return rows.groupBy("name", "bucket").agg(latest).select("name", "latest.*", "bucket")
    if name == "points":
        return rows.groupBy("name", "date", "bucket").agg(F.min("price").alias("price")).select("name", "date", "price", "bucket")
    keys, order = FIRST_WINS[name]
    if name == "links":  # a link pairs with the store counts of its day
        rows = rows.withColumn("day", F.to_date("captured_at"))
    return M.first_per_key(rows, [*keys, "bucket"], order).select(*[c for c in rows.columns if c != "bucket"], "bucket")


# Extracted tables that carry the product name their rows resolve through.
NAME_KEYED = ("product_records", "options", "points", "reviews")
# Merged tables rebuilt by product-name bucket.
BUCKETED = ("product_info", "option_info", "lowest_price_info", "prd_review_info")
# Extracted tables bucketed by store URL, the key sales rows are attributed through.
STORE_KEYED = {"links": "seller_url", "stores": "url"}
# Stored child rows whose id has no stored product: nothing captured can resolve
# to them, so their bucket is never rebuilt.
ORPHAN_BUCKET = -1
DEFAULT_BUCKETS = 16


def name_bucket(name, buckets: int):
    """Hash bucket of a product name; every merge of a name's rows stays inside it."""
    return F.pmod(F.xxhash64(name), F.lit(buckets)).cast("int")


def bucketed_stored(stored: dict[str, DataFrame], buckets: int) -> dict[str, DataFrame]:
    """The stored tables with the name bucket of the product each row belongs to."""
    products = stored["product_info"].withColumn("bucket", name_bucket(F.col("name"), buckets))
    id_bucket = products.groupBy(F.col("id").alias("_pid")).agg(F.min("bucket").alias("bucket"))
    out = {"product_info": products}
    for name in ("option_info", "lowest_price_info", "prd_review_info"):
        key = "prd_id" if name == "prd_review_info" else "id"
        table = stored[name]
        joined = table.join(id_bucket, table[key] == id_bucket["_pid"], "left").drop("_pid")
        out[name] = joined.withColumn("bucket", F.coalesce("bucket", F.lit(ORPHAN_BUCKET)))
    return out


def _with_bucket(schema):
    return T.StructType(list(schema.fields) + [T.StructField("bucket", T.IntegerType())])


TABLE_SCHEMAS = {
    "new_prd_sales": schemas.NEW_PRD_SALES,
    "product_info": schemas.PRODUCT_INFO,
    "option_info": schemas.OPTION_INFO,
    "lowest_price_info": schemas.LOWEST_PRICE_INFO,
    "prd_review_info": schemas.PRD_REVIEW_INFO,
}


def _write_buckets(df: DataFrame, path: str, dynamic: bool = False) -> None:
    """Write ``df`` partitioned by bucket (the writers cluster rows by bucket first)."""
    if dynamic:
        write_snapshot(df, path, ["bucket"])
    else:
        write_table(df, path, ["bucket"])


def _read_bucketed(spark: SparkSession, path: str, name: str, touched: list[int] | None = None) -> DataFrame:
    df = spark.read.schema(_with_bucket(TABLE_SCHEMAS[name])).parquet(path)
    return df if touched is None else df.where(F.col("bucket").isin(touched))


def _prepare_tables(spark: SparkSession, stored: dict[str, DataFrame], out: str, buckets: int) -> int:
    """Write the bucketed stored tables (the immutable base) and the first merged copy, once.

    Returns the bucket count the folder was prepared with.
    """
    marker = f"{out}/prepared"
    try:
        return spark.read.schema("buckets int").parquet(marker).first()[0]
    except AnalysisException:  # the folder has not been prepared yet
        pass
    for name, df in bucketed_stored(stored, buckets).items():
        _write_buckets(df, f"{out}/base/{name}")
        _write_buckets(_read_bucketed(spark, f"{out}/base/{name}", name), f"{out}/merged/{name}")
    sales = stored["new_prd_sales"].withColumn("bucket", name_bucket(F.col("url"), buckets))
    _write_buckets(sales, f"{out}/base/new_prd_sales")
    _write_buckets(_read_bucketed(spark, f"{out}/base/new_prd_sales", "new_prd_sales"),
                   f"{out}/merged/new_prd_sales")
    write_table(spark.createDataFrame([(buckets,)], "buckets int"), marker)
    return buckets


def read_winners(spark: SparkSession, out: str, name: str, touched: list[int] | None = None) -> DataFrame:
    """The winners of one extracted table so far, of all buckets or some."""
    rows = _read_state(spark, f"{out}/winners", name, _winner_schemas(spark)[name])
    return rows if touched is None else rows.where(F.col("bucket").isin(touched))


def stage_winners(spark: SparkSession, out: str, batch: DataFrame, batch_id: int, buckets: int) -> None:
    """Extract a batch, and write the new winners of every bucket it touches to its staging folder."""
    staging = _staging(out, batch_id)
    parsed = parse_batch(batch).persist()
    try:
        for name, rows in extract_pages(parsed).items():
            if name.endswith("quarantine"):
                write_table(rows, _batch_dir(f"{out}/state/{name}", batch_id))
            else:
                rows = rows.withColumn("bucket", name_bucket(F.col(STORE_KEYED.get(name, "name")), buckets))
                write_table(winners(name, rows), f"{staging}/batch/{name}")
    finally:
        parsed.unpersist()
    for name, schema in _winner_schemas(spark).items():
        new = spark.read.schema(schema).parquet(f"{staging}/batch/{name}")
        touched = [r[0] for r in new.select("bucket").distinct().collect()]
        _write_buckets(winners(name, read_winners(spark, out, name, touched).unionByName(new)), f"{staging}/winners/{name}")


def publish_winners(spark: SparkSession, out: str, batch_id: int) -> dict[str, set[int]]:
    """Replace the buckets that a batch has staged; returns them per extracted table."""
    touched = {}
    for name, schema in _winner_schemas(spark).items():
        staged = spark.read.schema(schema).parquet(f"{_staging(out, batch_id)}/winners/{name}")
        _write_buckets(staged, f"{out}/winners/{name}", dynamic=True)
        touched[name] = {r[0] for r in staged.select("bucket").distinct().collect()}
    return touched


def rebuild_buckets(spark: SparkSession, out: str, touched: list[int], buckets: int, batch_id: int) -> DataFrame:
    """Recompute the merged tables of ``touched`` buckets from the base and their winners.

    Reads only those buckets (partition pruning on both) and overwrites only
    their partitions; every other bucket keeps its files.  Returns the product
    URLs whose (id, url) pairs changed, which sales must re-attribute.
    """
    base = {name: _read_bucketed(spark, f"{out}/base/{name}", name, touched) for name in BUCKETED}
    st = {name: read_winners(spark, out, name, touched) for name in NAME_KEYED}
    taken = spark.read.schema(_with_bucket(schemas.PRODUCT_INFO)).parquet(f"{out}/base/product_info").select("id")
    products = M.upsert_by_name(base["product_info"].drop("bucket"), st["product_records"].drop("bucket"),
                                I.ARRIVAL, taken_ids=taken)
    products = products.withColumn("bucket", name_bucket(F.col("name"), buckets))
    # Keep the touched buckets' old (id, url) pairs before their files are
    # replaced.  A replayed batch reuses the first attempt's copy (its marker is
    # written after it), since by then the merged files may already be new.
    before = f"{_staging(out, batch_id)}/product_urls"
    if not _is_marked(spark, f"{before}_written"):
        old_pairs = _read_bucketed(spark, f"{out}/merged/product_info", "product_info", touched)
        write_table(old_pairs.select("id", "url"), before)
        _mark(spark, f"{before}_written")
    _write_buckets(products, f"{out}/merged/product_info", dynamic=True)
    merged = _read_bucketed(spark, f"{out}/merged/product_info", "product_info", touched).drop("bucket")
    children = {
        "option_info": I.add_options(base["option_info"], I.resolve_options(st["options"], merged)),
        "lowest_price_info": I.add_prices(base["lowest_price_info"], I.resolve_points(st["points"], merged)),
        "prd_review_info": I.add_reviews(base["prd_review_info"], I.review_batch(st["reviews"], merged)),
    }
    for name, df in children.items():
        _write_buckets(df, f"{out}/merged/{name}", dynamic=True)
    old = spark.read.schema("id long, url string").parquet(before)
    new = merged.select("id", "url")
    return old.exceptAll(new).unionByName(new.exceptAll(old)).select("url").distinct()


def sales_buckets_for_urls(spark: SparkSession, out: str, product_urls: DataFrame) -> set[int]:
    """Store-URL buckets of the seller links of the given product URLs."""
    links = read_winners(spark, out, "links")
    hits = links.select("product_url", "bucket").join(
        product_urls.select(F.col("url").alias("product_url")), "product_url", "left_semi"
    )
    return {r[0] for r in hits.select("bucket").distinct().collect()}


def rebuild_sales(spark: SparkSession, out: str, touched: list[int], buckets: int) -> None:
    """Recompute new_prd_sales of the ``touched`` store-URL buckets.

    Links and store counts pair within a bucket (both are bucketed by the store
    URL); products are looked up by URL in the merged product table.
    """
    links, stores = (read_winners(spark, out, name, touched).drop("bucket") for name in ("links", "stores"))
    products = spark.read.schema(_with_bucket(schemas.PRODUCT_INFO)).parquet(f"{out}/merged/product_info")
    batch = I.sales_batch(products.select("id", "url"), links, stores)
    base = _read_bucketed(spark, f"{out}/base/new_prd_sales", "new_prd_sales", touched).drop("bucket")
    merged = I.add_sales(base, batch).withColumn("bucket", name_bucket(F.col("url"), buckets))
    _write_buckets(merged, f"{out}/merged/new_prd_sales", dynamic=True)


def merged_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """One merged table of an ingest folder, without its bucket column."""
    return _read_bucketed(spark, f"{out}/merged/{name}", name).drop("bucket")


def incremental_capture_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None,
                               buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge captures read as a stream into the five stored tables; return product_info.

    ``out_dir`` holds the stream checkpoint, the winners of the captures so far,
    the stored tables bucketed by product name or, for sales, by store URL (``base``)
    and the merged tables (``merged``); rerunning with the same ``out_dir``
    resumes after the last merged batch.  A batch reads and rebuilds only the
    buckets its captures touch, with one row per key and none of the rest;
    ``buckets`` sets how finely the tables are split (use thousands on a large
    table).
    """
    out = out_dir or work_dir(spark, "incremental_ingest")
    stored = {name: read_table(spark, tables_dir, name) for name in STORED}
    buckets = _prepare_tables(spark, stored, out, buckets)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        staged = f"{_staging(out, batch_id)}/winners_written"
        if not _is_marked(spark, staged):
            stage_winners(spark, out, batch, batch_id, buckets)
            _mark(spark, staged)
        changed = publish_winners(spark, out, batch_id)
        touched = set().union(*(changed[name] for name in NAME_KEYED))
        sales_touched = set().union(*(changed[name] for name in STORE_KEYED))
        if touched:
            changed_urls = rebuild_buckets(spark, out, sorted(touched), buckets, batch_id)
            sales_touched |= sales_buckets_for_urls(spark, out, changed_urls)
        if sales_touched:
            rebuild_sales(spark, out, sorted(sales_touched), buckets)

    _run_stream(stream_captures(spark, tables_dir, max_files_per_trigger), merge_batch, f"{out}/checkpoint")
    return merged_table(spark, out, "product_info").select(*schemas.PRODUCT_INFO.fieldNames())


@lru_cache(maxsize=1)
def _winner_schemas(spark: SparkSession) -> dict:
    """Schemas of the winner tables, taken from the extraction plan itself."""
    empty = extract_pages(parse_batch(spark.createDataFrame([], schemas.CAPTURES)))
    return {name: winners(name, rows.withColumn("bucket", F.lit(None).cast("int"))).schema
            for name, rows in empty.items() if not name.endswith("quarantine")}


# -- streaming listing snapshot ------------------------------------------------------

LISTING_STATE = [
    "capture_id", "kind", "captured_at", "run_id", "attempt", "page_index", "category_id",
    "product_set", "status_label", "body",
]


def label_listing_batch(batch: DataFrame) -> DataFrame:
    """Labelled listing captures; bodies are kept only for API pages that are ok."""
    labelled = L.labelled_listings(batch)
    return labelled.withColumn("body", F.when(F.col("status_label") == "ok", F.col("body"))).select(*LISTING_STATE)


def run_bucket(buckets: int):
    """Hash bucket of a category run; a run's captures always share one."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in L.RUN]), F.lit(buckets)).cast("int")


def streaming_listing_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None,
                               buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The weekly listing snapshot maintained from captures read as a stream.

    Per batch, the category runs it touches are rebuilt from all their
    captures seen so far.  The listing state is bucketed by run and the snapshot
    partitioned by category, so only the touched parts of both are read.  Only
    partitions in which a row appears, changes or goes are rewritten.  A
    partition left without rows keeps one without a page, which readers skip.
    The new partitions are staged before any old file is replaced, and a batch
    repeated after a failure takes its own staged copy.  The work list with
    finished categories is written as a new version per batch.  Returns the
    snapshot table.
    """
    out = out_dir or work_dir(spark, "streaming_snapshot")
    categories = read_table(spark, tables_dir, "categories")
    state_root = f"{out}/state"
    accept_repeated_keys(spark)
    state_schema = label_listing_batch(spark.createDataFrame([], schemas.CAPTURES)).schema
    empty_state = spark.createDataFrame([], state_schema)
    row_schema = snapshot_rows(empty_state, empty_state, categories).schema

    def stage_changes(touched: DataFrame, staging: str) -> None:
        """Write the new content of every partition whose rows change to ``staging``/rows."""
        places = touched.select("bucket", "category_id").distinct().collect()
        state = _read_state(spark, state_root, "listing", _with_bucket(state_schema))
        runs = state.where(F.col("bucket").isin(sorted({r["bucket"] for r in places}))).join(
            touched, [state[c].eqNullSafe(touched[c]) for c in L.RUN], "left_semi")
        write_table(snapshot_rows(runs, runs, categories), f"{staging}/new")
        new = spark.read.schema(row_schema).parquet(f"{staging}/new")

        ids = [r["category_id"] for r in places if r["category_id"] is not None]
        current = _read_state(spark, out, "snapshot", row_schema).select(*row_schema.fieldNames())
        current = current.where(F.col("category_id").isin(ids) | F.col("category_id").isNull())
        of_run = [current[c].eqNullSafe(touched[c]) for c in L.RUN]
        old = current.where("page_index is not null").join(touched, of_run, "left_semi")
        changed = old.exceptAll(new).unionByName(new.exceptAll(old)).select(*SNAPSHOT_PARTITIONS).distinct()
        write_table(changed, f"{staging}/partitions")
        changed = spark.read.schema(changed.schema).parquet(f"{staging}/partitions")

        def inside(rows: DataFrame) -> DataFrame:
            return rows.join(changed, [rows[c].eqNullSafe(changed[c]) for c in SNAPSHOT_PARTITIONS], "left_semi")

        others = current.where("page_index is not null").join(touched, of_run, "left_anti")
        rows = inside(others).unionByName(inside(new))
        filled = rows.select(*SNAPSHOT_PARTITIONS).distinct()
        emptied = changed.join(filled, [changed[c].eqNullSafe(filled[c]) for c in SNAPSHOT_PARTITIONS], "left_anti")
        write_table(rows.unionByName(emptied, allowMissingColumns=True), f"{staging}/rows")

    def update(batch: DataFrame, batch_id: int) -> None:
        labelled = label_listing_batch(batch).withColumn("bucket", run_bucket(buckets))
        _write_buckets(labelled, _batch_dir(f"{state_root}/listing", batch_id))
        written = spark.read.schema(_with_bucket(state_schema)).parquet(_batch_dir(f"{state_root}/listing", batch_id))
        write_table(L.finished_pairs(written), _batch_dir(f"{state_root}/finished", batch_id))
        touched = written.where(F.col("kind") == "listing_json").select(*L.RUN, "bucket").distinct()
        staging = f"{out}/staging/{batch_id:012d}"
        try:
            spark.read.schema("batch_id long").parquet(f"{staging}/complete")
        except AnalysisException:  # the first attempt at this batch, or one that failed while staging
            stage_changes(touched, staging)
            write_table(spark.createDataFrame([(batch_id,)], "batch_id long"), f"{staging}/complete")
        write_snapshot(spark.read.schema(row_schema).parquet(f"{staging}/rows"), f"{out}/snapshot", SNAPSHOT_PARTITIONS)
        finished = _read_state(spark, state_root, "finished", "category_id long, product_set string")
        write_table(mark_done(categories, finished), f"{out}/categories/v={batch_id:012d}")

    _run_stream(stream_captures(spark, tables_dir, max_files_per_trigger), update, f"{out}/checkpoint")
    return _read_state(spark, out, "snapshot", row_schema).where("page_index is not null").select(*SNAPSHOT_COLUMNS)

