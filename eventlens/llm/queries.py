"""Jobs over the tables of a folder: each reads its tables whole, applies one operator and returns its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.contamination import find_contamination
from eventlens.llm.html_text import extract_main_text, train_block_tree
from eventlens.llm.language_id import identify_languages, train_language_model
from eventlens.llm.mixing import mix_sources, text_words
from eventlens.llm.near_duplicates import find_near_duplicates
from eventlens.llm.periodic_runs import collapse_runs
from eventlens.llm.quality_ratio import ratio_weights, score_quality
from eventlens.llm.resharding import plan_resharding, reshard, text_size, write_shards
from eventlens.llm.secret_scan import labelled_findings, scan_secrets, train_secret_model
from eventlens.llm.shingle_join import join_similar
from eventlens.llm.warc import as_records, read_archives, write_archives
from eventlens.llm.whitening import usable, whiten
from eventlens.session import run_folder
from eventlens.sources.tables import read_table

PAGE_ID = "urn:page:"


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies and the number of similar documents of every document."""
    return join_similar(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, equal pages once, and describe each page from what is read back."""
    path = run_folder(spark, "archived_pages")
    write_archives(as_records(read_table(spark, data_dir, "pages"), PAGE_ID), path)
    stored = F.col("payload").isNotNull()

    def page_of(column: str) -> Column:
        return F.substring(column, len(PAGE_ID) + 1, 20).try_cast("long")

    return read_archives(spark, path).select(
        page_of("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page_of("refers_to").alias("refers_to"), F.col("target_uri").alias("url"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per pattern, a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    rows = scan_secrets(docs, train_secret_model(labelled_findings(docs)))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda s: s.kind != "network")
    return rows.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(by_pattern), 256).alias("base_sha256"),
                       listed(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"), train_block_tree())
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that copy a test item of the benchmark, with how much of it they hold."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept; texts labelled good are the trusted ones."""
    docs = read_table(spark, data_dir, "documents")
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return score_quality(docs, ratio_weights(docs, good))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the others test it."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    found = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents moved from 12 to 16 shards of near equal bytes: where each lies in the rewritten files."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    plan = plan_resharding(spark, docs)
    rows = reshard(docs, plan)
    path = run_folder(spark, "sharded_documents")
    write_shards(rows, path, plan.changed)
    placed = spark.read.schema(rows.schema).parquet(path)
    if len(plan.changed) < 16:
        placed = placed.unionByName(rows.where(~F.col("shard").isin(plan.changed)))
    return placed.select(
        "doc_id", text_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    mix = mix_sources(docs.select("doc_id", "source", text_words(F.col("text")).alias("size")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component of near duplicates; the first document of each is kept."""
    found = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings projected on their eight main components with unit variance, one row per vector and component.

    Entries are taken as whole 1024ths, so that sums over all vectors are exact.
    """
    table = read_table(spark, data_dir, "embeddings").where(usable(F.col("embedding")))
    values = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")).cast("long") + 100000)
    fit = whiten(table.select("vec_id", values.alias("values")))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None:
        return spark.createDataFrame([], schema)
    # Decimals hold what may pass the range of a long on the way.
    part = F.zip_with("values", F.lit(fit.sums), lambda x, s: (F.lit(fit.count) * x - s).cast("decimal(19,0)"))
    deviation = F.aggregate(part, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)")).try_cast("long")
    rows = fit.rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.count).cast("long").alias("n"), "deviation", "whitened",
        F.lit(fit.explained)[F.col("place")].alias("explained"), F.lit(fit.identity_error).alias("identity_error"))


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text: how many, the longest, and digests of all runs and of the text without the repeats."""
    found = collapse_runs(docs)
    # The longest run comes first; of equally long ones the earliest, then the one with the shortest period.
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("shortness"), r.start.alias("start"), r.period.alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.sha2(listed, 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, period = -F.col("longest.shortness"), F.col("longest.period")
    return rows.select("doc_id", "n_runs", F.col("longest.start").alias("start"), length.alias("length"), period.alias("period"),
                       F.floor(1000 * length / period).cast("long").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
