"""Each text operator applied to the whole tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.llm import collocations, decontamination, importance, licenses, line_dedup, mixing, near_duplicates, nearest, periodic_runs, quality_rules, repeated_text, secrets, sharding
from daypanel.sources.tables import read_table


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards."""
    return sharding.shard_manifest(read_table(spark, data_dir, "documents"), shards=40)


def line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once lines that five or more documents share stay in one of them only."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with benchmark passages, contaminated if these cover a twentieth of the words."""
    found = decontamination.find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def is_contaminated():
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, with the number that a single source has.

    A document's source is its owner, and the source's part in one language the repository.
    """
    docs = read_table(spark, data_dir, "documents")
    found = secrets.scan_secrets(docs, repository=F.concat_ws("/", "source", "lang"), owner=F.col("source"))

    def count(kind: str):
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(p.kind) for p in secrets.BASE_PATTERNS],
        F.sha2(secrets.spans_text(F.col("base_spans")), 256).alias("base_sha256"),
        secrets.spans_text(F.col("spans")).alias("spans"),
        "n_live",
        "n_example",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    return quality_rules.judge_quality(read_table(spark, data_dir, "documents"))


def target_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 85 % of the documents that are drawn by their likeness to those labelled good and not toxic."""
    good = read_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    return importance.sample_like_target(read_table(spark, data_dir, "documents"), good, share=0.85)


#: Shares of the training tokens by what the labels say of a document.
TARGET_SHARES = {"good": 0.97, "poor": 0.02, "toxic": 0.01}


def labelled_domains(labels: DataFrame) -> DataFrame:
    """Toxic documents form a domain of their own, and the others one for good and one for poor quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document, so that good, poor and toxic text reach their target shares."""
    labels = labelled_domains(read_table(spark, data_dir, "labels"))
    return mixing.mix_domains(read_table(spark, data_dir, "documents"), labels, TARGET_SHARES).drop("key")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of similar documents that each belongs to, and the number of texts that it is linked to."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents")).drop("key", "class_key")


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once strings of 50 bytes that an earlier document has are cut."""
    cut = repeated_text.remove_repeated_text(read_table(spark, data_dir, "documents"))
    removed = F.aggregate(F.zip_with("begins", "ends", lambda b, e: e - b), F.lit(0).cast("long"), lambda a, n: a + n)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("begins").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs: how many, the one with the most periods, and digests of all runs and of the text without them."""
    found = periodic_runs.find_periodic_runs(docs)
    run = "struct<start: bigint, length: bigint, period: bigint>"
    # Runs are in the order that breaks ties, so a later one has to have more periods; products compare the shares exactly.
    most = F.reduce(
        "runs",
        F.lit(None).cast(run),
        lambda best, x: F.when(best.isNull() | (x["length"] * best["period"] > best["length"] * x["period"]), x).otherwise(best),
    )
    lines = F.array_join(F.transform("runs", lambda x: F.concat_ws(",", x["start"], x["length"], x["period"])), "\n")
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"most.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language that occur a hundred times or more."""
    found = collocations.collocations(read_table(spark, data_dir, "documents"), F.col("lang"), least=100, longest=5, top=2000)
    return found.withColumnRenamed("group", "lang")
