"""Runnable jobs over a folder of tables, one function per job.

Every job takes a session and the folder holding the tables
(``<folder>/<name>.parquet``) and returns a DataFrame. Jobs that write keep
their files in a fresh folder under the session's checkpoint folder; the
stories index of the folder (``vector_index`` with its definition in
``index_defs``) is attached to a new store there without being copied.

The names of the tables and indexes are those of the archive and search
logs: ``archive_items``, ``vector_index`` (index ``stories``),
``replica_index`` (index ``stories_replica``), ``index_writes``,
``search_requests``, ``request_vectors`` and ``index_defs``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecsift.functions import text as text_fns
from vecsift.functions.encoders import embed, hashing_encoder, piece_encoder, resolve_encoder
from vecsift.functions.vectors import INNER_PRODUCT, L2, cosine_similarity_score, is_valid_vector
from vecsift.operators import groups, hybrid
from vecsift.operators.compare import compare_indexes, refresh_delta, vector_audit
from vecsift.operators.responses import display_lines, export_json_lines, read_json_lines, responses, with_json
from vecsift.operators.selection import latest_versions, select_stories, story_documents
from vecsift.operators.upsert import latest_per_key
from vecsift.operators.validate import check_requests, check_writes
from vecsift.plans import build
from vecsift.plans import copy as copying
from vecsift.plans import evaluate, related, upkeep
from vecsift.plans.ann import assign_new_rows, build_cells, load_cells, place_new_rows, recall_by_probes, search_cells
from vecsift.plans.search import answered_requests, refuse_empty, search_requests
from vecsift.plans.textsearch import ask, search_archive_by_text, search_comments, search_index_by_text, search_passages
from vecsift.session import fresh_work_dir, write_once
from vecsift.sources.definitions import clone_definition, definitions_frame, dimension_of, encoder_of, read_definitions
from vecsift.sources.index_store import INDEX_COLUMNS, IndexStore, conform
from vecsift.sources.tables import read_table, stream_path, table_path
from vecsift.streaming.alerts import read_alerts, start_alerts
from vecsift.streaming.indexing import index_rows, start_indexing
from vecsift.streaming.search import read_hits, start_search

STORIES = "stories"
REPLICA = "stories_replica"
# Index name -> table holding its rows in a folder of tables.
INDEX_TABLES = {STORIES: "vector_index", REPLICA: "replica_index"}


def _definitions(spark: SparkSession, folder: str) -> dict[str, dict[str, str]]:
    return read_definitions(read_table(spark, folder, "index_defs"))


def _stories_spec(spark: SparkSession, folder: str) -> tuple[str, int]:
    defs = read_table(spark, folder, "index_defs").where(F.col("index_name") == STORIES)
    d = read_definitions(defs).get(STORIES, {})
    return encoder_of(d) or "text-encoder-small", dimension_of(d) or 384


def attach_folder(spark: SparkSession, folder: str, label: str) -> IndexStore:
    """A new store whose indexes are the folder's index tables and definitions."""
    store = IndexStore(spark, fresh_work_dir(spark, label))
    for name, definition in _definitions(spark, folder).items():
        table = INDEX_TABLES.get(name)
        store.attach(name, table_path(folder, table) if table else None, definition)
    return store


def top_stories(spark: SparkSession, folder: str) -> DataFrame:
    """The stories a default build would index, best first, before any embedding."""
    return select_stories(read_table(spark, folder, "archive_items"))


def archive_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The current state of every archive item: its most recently captured row."""
    return latest_versions(read_table(spark, folder, "archive_items"))


def semantic_search(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged request answered with its top n stories by cosine similarity.

    Requests that cannot be answered are recorded with their reason in a
    ``unanswered`` table under a new work folder.
    """
    encoder, dim = _stories_spec(spark, folder)
    result = search_requests(
        read_table(spark, folder, "vector_index"),
        read_table(spark, folder, "search_requests"),
        read_table(spark, folder, "request_vectors"),
        encoder=encoder, dim=dim,
    )
    result.rejects.write.parquet(fresh_work_dir(spark, "search") + "/unanswered")
    return result.hits


def query_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Search requests that cannot be answered, with the first reason."""
    encoder, dim = _stories_spec(spark, folder)
    checked = check_requests(
        read_table(spark, folder, "search_requests"), read_table(spark, folder, "request_vectors"),
        encoder=encoder, dim=dim,
    )
    return checked.where(F.col("reason").isNotNull()).select(
        F.col("query_id").alias("request_id"), "reason"
    )


# -- search variants -------------------------------------------------------

def _search(spark: SparkSession, folder: str, **kwargs) -> DataFrame:
    encoder, dim = _stories_spec(spark, folder)
    return search_requests(
        read_table(spark, folder, "vector_index"),
        read_table(spark, folder, "search_requests"),
        read_table(spark, folder, "request_vectors"),
        encoder=encoder, dim=dim, **kwargs,
    ).hits


def _answered(spark: SparkSession, folder: str) -> DataFrame:
    encoder, dim = _stories_spec(spark, folder)
    return answered_requests(
        read_table(spark, folder, "search_requests"), read_table(spark, folder, "request_vectors"),
        encoder=encoder, dim=dim,
    )


def batch_search_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One response per answered request: trimmed query, ordered hits, count and JSON text."""
    return with_json(responses(_search(spark, folder), _answered(spark, folder)))


def export_results(spark: SparkSession, folder: str) -> DataFrame:
    """Responses of all answered requests written as JSON lines to a new folder, read back."""
    out = fresh_work_dir(spark, "export") + "/responses"
    export_json_lines(responses(_search(spark, folder), _answered(spark, folder)), out)
    return read_json_lines(spark, out)


def hits_display(spark: SparkSession, folder: str) -> DataFrame:
    """Result lines as shown to users: rank, title, link, discussion link, percentage."""
    return display_lines(_search(spark, folder))


def filtered_search(spark: SparkSession, folder: str) -> DataFrame:
    """Top stories per request among those from 2024-2025 with a score of at least 10."""
    start = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")
    cond = (F.col("time") >= start) & (F.col("time") < end) & (F.col("score") >= 10)
    return _search(spark, folder, candidates=cond)


# Author whose stories the author-filtered search is limited to.
FILTER_AUTHOR = "linkrelay_bot"


def author_filtered_search(spark: SparkSession, folder: str) -> DataFrame:
    """Top stories per request among those written by one author."""
    return _search(spark, folder, candidates=F.col("author") == F.lit(FILTER_AUTHOR))


def l2_search(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest stories per request by squared Euclidean distance, similarity 1 / (1 + d)."""
    return _search(spark, folder, metric=L2)


def inner_product_search(spark: SparkSession, folder: str) -> DataFrame:
    """Stories of largest inner product per request."""
    return _search(spark, folder, metric=INNER_PRODUCT)


def related_stories(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar other stories of every indexed story."""
    _, dim = _stories_spec(spark, folder)
    return related.related_stories(read_table(spark, folder, "vector_index"), dim=dim)


# -- test-encoder jobs -----------------------------------------------------

def embed_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Word-hashing vectors of every logged query text, as typed."""
    requests = read_table(spark, folder, "search_requests").where(F.col("query").isNotNull())
    return embed(requests.select("request_id", "query"), "query", hashing_encoder()).select(
        "request_id", "embedding"
    )


def text_search(spark: SparkSession, folder: str) -> DataFrame:
    """Requests answered end to end: archive -> test-encoder index -> ranked hits."""
    return search_archive_by_text(
        read_table(spark, folder, "archive_items"), read_table(spark, folder, "search_requests"),
        hashing_encoder(),
    )


# -- links -----------------------------------------------------------------

def permalink(spark: SparkSession, folder: str) -> DataFrame:
    """Discussion link of every indexed story."""
    return read_table(spark, folder, "vector_index").select("id", text_fns.permalink("id").alias("permalink"))


def display_url(spark: SparkSession, folder: str) -> DataFrame:
    """The link shown for every indexed story: its URL, else its discussion link."""
    return read_table(spark, folder, "vector_index").select("id", text_fns.display_url("url", "id").alias("display_url"))


def similarity_pct(spark: SparkSession, folder: str) -> DataFrame:
    """How far each logged write would move the stored vector: similarity and percentage text."""
    _, dim = _stories_spec(spark, folder)
    writes = read_table(spark, folder, "index_writes").where(is_valid_vector("embedding", dim))
    stored = read_table(spark, folder, "vector_index").where(is_valid_vector("embedding", dim))
    pairs = writes.select("seq", "id", F.col("embedding").alias("w")).join(
        stored.select("id", F.col("embedding").alias("s")), "id"
    )
    sim = cosine_similarity_score("w", "s")
    return pairs.select("seq", "id", sim.alias("similarity")).withColumn(
        "similarity_pct", text_fns.similarity_pct("similarity")
    )


# -- index metadata and audits ---------------------------------------------

def index_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Document count of the stories index and the encoder it was built with."""
    encoder, _ = _stories_spec(spark, folder)
    return read_table(spark, folder, "vector_index").agg(
        F.count(F.lit(1)).alias("total_stories")
    ).select("total_stories", F.lit(encoder).alias("model"))


def index_count(spark: SparkSession, folder: str) -> DataFrame:
    """Documents held by every defined index, and whether it is empty."""
    names = read_table(spark, folder, "index_defs").select("index_name").distinct()
    counts = None
    for name, table in INDEX_TABLES.items():
        c = read_table(spark, folder, table).agg(F.count(F.lit(1)).alias("docs")).select(
            F.lit(name).alias("index_name"), "docs"
        )
        counts = c if counts is None else counts.unionByName(c)
    out = names.join(counts, "index_name", "left").select(
        "index_name", F.coalesce("docs", F.lit(0)).cast("bigint").alias("docs")
    )
    return out.withColumn("empty", F.col("docs") == 0)


# Name of the index the clone job creates.
CLONE_NAME = "stories_copy"


def index_clone_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The stories definition without instance settings, created as index ``stories_copy``."""
    store = attach_folder(spark, folder, "clone")
    cloned = clone_definition(store.definition(STORIES))
    enc, dim = encoder_of(cloned), dimension_of(cloned)
    store.create(CLONE_NAME, enc, dim, definition=cloned)
    return definitions_frame(spark, CLONE_NAME, store.definition(CLONE_NAME))


def index_vector_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each index counted by the first problem of their stored vector."""
    defs = _definitions(spark, folder)
    parts = []
    for name, table in INDEX_TABLES.items():
        dim = dimension_of(defs.get(name, {})) or 384
        parts.append((name, read_table(spark, folder, table), dim))
    return vector_audit(parts)


def copy_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Ids where the stories index and its replica disagree."""
    return compare_indexes(
        read_table(spark, folder, "vector_index"), read_table(spark, folder, "replica_index"), INDEX_COLUMNS
    )


def index_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged write the index refuses, with the first reason."""
    _, dim = _stories_spec(spark, folder)
    checked = check_writes(read_table(spark, folder, "index_writes"), dim)
    return checked.where(F.col("reason").isNotNull()).select("seq", "id", "reason")


def index_refresh_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Stories a default build would add or change in the stories index."""
    selected = story_documents(select_stories(read_table(spark, folder, "archive_items")))
    fields = ["title", "url", "score", "author", "time", "comments", "document"]
    return refresh_delta(selected, read_table(spark, folder, "vector_index"), fields)


# -- jobs that write an index ----------------------------------------------

def build_index(spark: SparkSession, folder: str) -> DataFrame:
    """Default cumulative build of the archive's top stories into the stories index."""
    store = attach_folder(spark, folder, "build")
    encoder, dim = _stories_spec(spark, folder)
    return build.build_index(store, STORIES, read_table(spark, folder, "archive_items"), resolve_encoder(spark, encoder, dim, stand_in=True)).index


def build_index_cleared(spark: SparkSession, folder: str) -> DataFrame:
    """The stories index rebuilt from scratch with the word-hashing test encoder."""
    store = attach_folder(spark, folder, "rebuild")
    return build.build_index(store, STORIES, read_table(spark, folder, "archive_items"), hashing_encoder(), clear=True).index


def build_index_exact_years(spark: SparkSession, folder: str) -> DataFrame:
    """A cleared build from stories created in exactly 2023 or 2025."""
    store = attach_folder(spark, folder, "years")
    return build.build_index(
        store, STORIES, read_table(spark, folder, "archive_items"), hashing_encoder(),
        years=(2023, 2025), exact_years=True, clear=True,
    ).index


def comment_index_build(spark: SparkSession, folder: str) -> DataFrame:
    """A test-encoder index of recent comments, their text as document."""
    store = attach_folder(spark, folder, "comments")
    return build.build_index(
        store, "comments", read_table(spark, folder, "archive_items"), hashing_encoder(), comments=True,
        clear=True,
    ).index


def apply_index_writes(spark: SparkSession, folder: str) -> DataFrame:
    """The stories index after applying the logged writes in batch order."""
    store = attach_folder(spark, folder, "writes")
    return build.apply_writes(store, STORIES, read_table(spark, folder, "index_writes")).index


def copy_index(spark: SparkSession, folder: str) -> DataFrame:
    """The replica after an append-mode copy of the stories index into it."""
    store = attach_folder(spark, folder, "copy")
    return copying.copy_index(store, STORIES, REPLICA, copying.APPEND).index


def copy_index_recreate(spark: SparkSession, folder: str) -> DataFrame:
    """The replica recreated from the stories index's valid rows and cloned definition."""
    store = attach_folder(spark, folder, "recreate")
    return copying.copy_index(store, STORIES, REPLICA, copying.RECREATE).index


def copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of an append-mode copy: source, copied, failed and final rows."""
    store = attach_folder(spark, folder, "report")
    return copying.copy_index(store, STORIES, REPLICA, copying.APPEND).report.frame(spark)


def index_clear(spark: SparkSession, folder: str) -> DataFrame:
    """The stories index read back after clearing it."""
    store = attach_folder(spark, folder, "clear")
    store.clear(STORIES)
    return store.read(STORIES)


# Name of the index the create job opens.
NEW_INDEX = "stories_new"


def index_create(spark: SparkSession, folder: str) -> DataFrame:
    """Index ``stories_new`` opened for a build: created empty and typed when absent."""
    store = attach_folder(spark, folder, "create")
    encoder, dim = _stories_spec(spark, folder)
    store.create(NEW_INDEX, encoder, dim)
    return store.read(NEW_INDEX)


# -- approximate search ----------------------------------------------------

def _cells(spark: SparkSession, folder: str, label: str):
    store = attach_folder(spark, folder, label)
    build_cells(store, STORIES)
    return store, load_cells(store, STORIES)


def ann_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable index row's cell among 16 cells of similar direction."""
    _, cells = _cells(spark, folder, "cells")
    return cells.rows.select("id", "cell")


def knn_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Requests answered by searching only the index cells nearest each request."""
    _, cells = _cells(spark, folder, "approx")
    _, dim = _stories_spec(spark, folder)
    return search_cells(cells, _answered(spark, folder), dim=dim)


def ann_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Recall of cell search against exact search for 1, 2, 4, 8 and 16 probed cells."""
    _, cells = _cells(spark, folder, "recall")
    _, dim = _stories_spec(spark, folder)
    return recall_by_probes(cells, _answered(spark, folder), dim=dim)


def ann_assign_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of newly written documents (latest valid write per id), without refitting.

    The documents are also added to the cell index, each in its cell.
    """
    store, cells = _cells(spark, folder, "assign")
    _, dim = _stories_spec(spark, folder)
    valid = check_writes(read_table(spark, folder, "index_writes"), dim).where(F.col("reason").isNull())
    latest = latest_per_key(valid.select("seq", *INDEX_COLUMNS), "id", ["seq"])
    assigned = assign_new_rows(cells, latest, dim=dim, keep=("seq", "id"))
    place_new_rows(store, STORIES, cells, latest.drop("seq"), dim=dim)
    return assigned


def search_stored_index(spark: SparkSession, folder: str) -> DataFrame:
    """Logged request texts answered from an index stored earlier, with the encoder that the index names."""
    store = IndexStore(spark, fresh_work_dir(spark, "stored"))
    encoder = hashing_encoder()
    store.create(STORIES, encoder.name, encoder.dim)
    build.add_stories(store, STORIES, read_table(spark, folder, "vector_index"), encoder)
    return search_index_by_text(store, STORIES, read_table(spark, folder, "search_requests"))


def comment_search(spark: SparkSession, folder: str) -> DataFrame:
    """Logged requests answered with the best matching comments and the stories they belong to."""
    return search_comments(
        read_table(spark, folder, "archive_items"), read_table(spark, folder, "search_requests"), hashing_encoder()
    )


def passage_search(spark: SparkSession, folder: str) -> DataFrame:
    """Logged requests answered from the whole text of all stories, with the passage that matches best."""
    return search_passages(
        read_table(spark, folder, "archive_items"), read_table(spark, folder, "search_requests"), hashing_encoder()
    )


def fill_search_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Archive stories that logged requests would have found had they been indexed; they join the index."""
    store = IndexStore(spark, fresh_work_dir(spark, "gaps"))
    encoder = hashing_encoder()
    store.create(STORIES, encoder.name, encoder.dim)
    store.commit(STORIES, conform(embed(read_table(spark, folder, "vector_index").drop("embedding"), "document", encoder)))
    return upkeep.fill_search_gaps(
        store, STORIES, read_table(spark, folder, "archive_items"), read_table(spark, folder, "search_requests"), encoder
    )


def remove_hidden_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Both indexes without the stories that moderation has hidden since they were indexed."""
    store = attach_folder(spark, folder, "hidden")
    upkeep.remove_hidden(store, list(INDEX_TABLES), read_table(spark, folder, "archive_items"))
    return reduce(
        DataFrame.unionByName, [store.read(name).select(F.lit(name).alias("index_name"), *INDEX_COLUMNS) for name in INDEX_TABLES]
    )


JOB_TYPE = 3


def add_stories(spark: SparkSession, folder: str) -> DataFrame:
    """One index filled from three feeds: plain documents, job offers of the archive, and logged writes."""
    store = IndexStore(spark, fresh_work_dir(spark, "feeds"))
    encoder = hashing_encoder()
    store.create(STORIES, encoder.name, encoder.dim)
    documents = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    build.add_stories(store, STORIES, documents, encoder, text="text")
    jobs = latest_versions(read_table(spark, folder, "archive_items")).where(F.col("type") == JOB_TYPE)
    # As epoch seconds, in which 0 stands for an unknown time.
    posted = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("time"))
    build.add_stories(
        store, STORIES, jobs.select("id", "title", "url", F.col("by").alias("author"), posted.alias("time")), encoder, text="title"
    )
    writes = read_table(spark, folder, "index_writes").withColumnRenamed("time_raw", "time")
    return build.add_stories(store, STORIES, writes, encoder, order="seq").index


# The encoder whose word pieces the tables hold.
PIECE_ENCODER = "text-encoder-mini"


def reembed_index(spark: SparkSession, folder: str) -> DataFrame:
    """The stories index after a switch to the word-piece encoder."""
    store = attach_folder(spark, folder, "reembed")
    encoder = piece_encoder(PIECE_ENCODER, read_table(spark, folder, "encoder_pieces"))
    return build.reembed_index(store, STORIES, encoder).index


def compare_encoders(spark: SparkSession, folder: str) -> DataFrame:
    """How well the word-hashing and the word-piece encoder find indexed stories by their titles.

    The mean results of each encoder are written to a ``report`` table under a new work folder.
    """
    encoders = [hashing_encoder(name="word-hashing"), piece_encoder(PIECE_ENCODER, read_table(spark, folder, "encoder_pieces"))]
    ranks = write_once(evaluate.compare_encoders(read_table(spark, folder, "vector_index"), encoders), "encoder-ranks")
    evaluate.encoder_report(ranks).write.parquet(fresh_work_dir(spark, "encoders") + "/report")
    return ranks


def ask_index(spark: SparkSession, folder: str, question: str = "distributed systems at scale", n: int = 10) -> DataFrame:
    """The stories that answer one question best, with question and number of hits as plain arguments."""
    encoder = piece_encoder(PIECE_ENCODER, read_table(spark, folder, "encoder_pieces"))
    return ask(embed(read_table(spark, folder, "vector_index").drop("embedding"), "document", encoder), question, encoder, n)


def refresh_story_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The stories index with the scores and comment counts of the archive's latest captures."""
    store = attach_folder(spark, folder, "counts")
    return build.refresh_counts(store, STORIES, read_table(spark, folder, "archive_items"))


def migrate_store(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of every index of one store, read back from another store that they were copied to."""
    store = attach_folder(spark, folder, "old-store")
    target = IndexStore(spark, fresh_work_dir(spark, "new-store"))
    copying.copy_store(store, target)
    return reduce(
        DataFrame.unionByName,
        [target.read(name).select(F.lit(name).alias("index_name"), *INDEX_COLUMNS) for name in target.names()],
    )


# -- streams ---------------------------------------------------------------

def continuous_indexing(spark: SparkSession, folder: str) -> DataFrame:
    """The stories index kept current from the archive read as a stream of captures."""
    work = fresh_work_dir(spark, "stream-index")
    store = IndexStore(spark, f"{work}/store")
    schema = read_table(spark, folder, "archive_items").schema
    query = start_indexing(
        spark, stream_path(folder, "archive_items"), schema, store, STORIES, hashing_encoder(), f"{work}/checkpoint"
    )
    query.awaitTermination()
    return index_rows(store, STORIES)


def live_search_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of the logged requests answered as they arrive on a stream."""
    work = fresh_work_dir(spark, "stream-search")
    encoder, dim = _stories_spec(spark, folder)
    schema = read_table(spark, folder, "search_requests").schema
    query = start_search(
        spark, stream_path(folder, "search_requests"), schema, read_table(spark, folder, "vector_index"),
        read_table(spark, folder, "request_vectors"), f"{work}/hits", f"{work}/checkpoint",
        encoder=encoder, dim=dim,
    )
    query.awaitTermination()
    return read_hits(spark, f"{work}/hits")


def search_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Saved searches told once of every story that matches them well, as the archive arrives on a stream."""
    work = fresh_work_dir(spark, "stream-alerts")
    schema = read_table(spark, folder, "archive_items").schema
    query = start_alerts(
        spark, stream_path(folder, "archive_items"), schema, read_table(spark, folder, "search_requests"), hashing_encoder(),
        f"{work}/alerts", f"{work}/checkpoint",
    )
    query.awaitTermination()
    return read_alerts(spark, f"{work}/alerts")


# -- hybrid ranking and model inference ------------------------------------

def hybrid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Stories per request ranked by the mean of keyword relevance and vector similarity."""
    _, dim = _stories_spec(spark, folder)
    index = read_table(spark, folder, "vector_index")
    refuse_empty(index)
    return hybrid.hybrid_search(index, _answered(spark, folder), dim=dim)


def embed_with_model(spark: SparkSession, folder: str) -> DataFrame:
    """Composed documents of the default build embedded by the stories index's encoder.

    The encoder runs as an iterator pandas UDF that loads the model once per
    Python worker; the session names the model (see
    ``vecsift.functions.encoders.encoder_model_setting``).
    """
    encoder, dim = _stories_spec(spark, folder)
    docs = story_documents(select_stories(read_table(spark, folder, "archive_items")))
    embedded = build.embed_documents(docs, resolve_encoder(spark, encoder, dim, stand_in=True), spark.sparkContext.defaultParallelism)
    return embedded.select("id", "document", "embedding")


# -- groupings -------------------------------------------------------------

def repost_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Indexed stories that share an identical vector with another story (reposts)."""
    _, dim = _stories_spec(spark, folder)
    return groups.repost_groups(read_table(spark, folder, "vector_index"), dim)


def repeated_queries(spark: SparkSession, folder: str) -> DataFrame:
    """How often each normalised query text was asked, with first and last arrival."""
    return groups.repeated_queries(read_table(spark, folder, "search_requests"))
