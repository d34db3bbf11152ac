"""The text jobs applied to the standard tables.

Every job is ``job(spark, tables)`` with a folder of ``<name>.parquet`` tables:
``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``pages``
(page_id, url, html), ``embeddings`` (vec_id, embedding) and ``labels``
(doc_id, toxic).
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm import centroids, decontaminate, language, packing, personal_data, scoring, secret_scan, simhash
from tallyho.llm import spelling, topk, toxicity, url_filter, warc
from tallyho.llm.common import id_remainder
from tallyho.session import output_dir
from tallyho.sources.tables import Tables, read_table

URL_RULES = [
    url_filter.UrlRule("allow", "org", "/"),
    url_filter.UrlRule("block", "example.org", "/es/"),
    url_filter.UrlRule("block", "example.org", "/en/1"),
    url_filter.UrlRule("allow", "com", "/fr/"),
    url_filter.UrlRule("block", "com", "/de/"),
]


def near_duplicates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Each document's fingerprint (16 hex digits) and its class of near duplicates."""
    classes = simhash.near_duplicate_classes(read_table(spark, tables, "documents"), shingle=3, max_distance=2)
    return classes.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def personal_data_spans(spark: SparkSession, tables: Tables) -> DataFrame:
    """Personal data in every document: counts per kind, and where each piece lies."""
    return personal_data.counted(personal_data.find_personal_data(read_table(spark, tables, "documents")))


def document_languages(spark: SparkSession, tables: Tables) -> DataFrame:
    """Each document's language, learned from two thirds of the labelled documents.

    ``held_out`` marks the other third, on which the accuracy can be measured.
    """
    docs = read_table(spark, tables, "documents")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    model = language.train(docs.filter(~held_out))
    marked = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language.identify(marked, model).select("doc_id", "held_out", "lang_pred", "score")


def secret_spans(spark: SparkSession, tables: Tables, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts per kind, and where each one lies."""
    ledger = output_dir(spark, "secret-ledger", ledger)
    return secret_scan.counted(secret_scan.find_secrets(read_table(spark, tables, "documents"), ledger))


def packed_sequences(spark: SparkSession, tables: Tables) -> DataFrame:
    """Where each document's tokens lie when all are packed into sequences of 4,096."""
    return packing.pack(read_table(spark, tables, "documents"))


def benchmark_contamination(spark: SparkSession, tables: Tables) -> DataFrame:
    """How many words of each document are benchmark passages, and of which items."""
    found = decontaminate.find_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return decontaminate.contamination(*found)


def url_verdicts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its path template."""
    return url_filter.judge_urls(read_table(spark, tables, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, tables: Tables) -> DataFrame:
    """The five highest inner products of every 50th vector with all others, in steps of 1/256."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, tables, "embeddings").filter(finite)
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return topk.highest_products(vectors.select("vec_id", steps.alias("vector")), F.col("id") % 50 == 0)


def language_model_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Each document's log10 probability under models learned from six sevenths of all documents."""
    docs = read_table(spark, tables, "documents")
    scores = scoring.score(docs, id_remainder(F.col("doc_id"), 7) != 2)
    return scores.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def web_archives(spark: SparkSession, tables: Tables, out: str | None = None) -> DataFrame:
    """Writes all pages to WARC files and lists the records read back from them."""
    folder = output_dir(spark, "web-archives", out)
    files = warc.write_archives(read_table(spark, tables, "pages"), folder)
    return warc.read_archives(files, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def embedding_clusters(spark: SparkSession, tables: Tables, rounds: int = 3) -> DataFrame:
    """Sixteen clusters of the embeddings of 64 components, in steps of 1/64.

    The first centroids are the vectors whose ids have the smallest hashes, so
    every run starts alike. Vectors with null, non-finite or huge components
    (beyond 2^20) are left out.
    """
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= centroids.LARGEST / 64))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    whole = read_table(spark, tables, "embeddings").filter((F.size("embedding") == 64) & fits)
    vectors = whole.select("vec_id", steps.alias("vector"))
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    seeds = [r["vector"] for r in vectors.orderBy(order.asc_nulls_last(), "vector").limit(16).collect()]
    found = centroids.cluster(vectors, seeds, rounds)
    sums = found.members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()
    inertia = {r["cluster"]: r["inertia"] for r in sums}
    about = [
        (i, inertia.get(i, 0), sum(inertia.values()), sha256(",".join(map(str, c)).encode()).hexdigest())
        for i, c in enumerate(found.centroids.tolist())
    ]
    each = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.members.join(F.broadcast(each), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def spelling_forms(spark: SparkSession, tables: Tables) -> DataFrame:
    """The usual form of every word of five or more letters that occurs three times or more.

    One word in 97 of each document loses a letter first, so that there are
    misspellings whose right form is known.
    """
    counts = spelling.word_counts(read_table(spark, tables, "documents"), misspell=97)
    return spelling.spelling_variants(counts.filter((F.length("word") >= 5) & (F.col("n") >= 3)))


def toxic_documents(spark: SparkSession, tables: Tables) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labelled ones.

    ``held_out`` marks the other quarter, on which the result can be measured.
    """
    docs = read_table(spark, tables, "documents")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = toxicity.train(docs.filter(~held_out), read_table(spark, tables, "labels"))
    scored = toxicity.score(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
