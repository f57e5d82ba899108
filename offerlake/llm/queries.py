"""Queries that run each operator on a full table. Large outputs are reduced to digests for comparison across runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm import corpus
from offerlake.llm.ann import NeighbourIndex
from offerlake.llm.bpe import round_trip_documents
from offerlake.llm.collocations import score_collocations, top_collocations
from offerlake.llm.corpus import in_fold, repartition_if_small, read_table
from offerlake.llm.kd_search import exact_top_k, quantize
from offerlake.llm.language_model import score_documents, train_language_model
from offerlake.llm.mixing import word_count
from offerlake.llm.phrases import mine_phrases
from offerlake.llm.piece_cache import resolve_tokenizer_path
from offerlake.llm.quality import assess_quality
from offerlake.llm.secrets import PATTERNS, scan_secrets
from offerlake.llm.simhash import near_duplicate_groups
from offerlake.llm.token_files import (
    LibraryEncoder,
    read_token_files,
    write_token_files,
)
from offerlake.llm.top_k import filter_finite_vectors
from offerlake.llm.toxicity import THRESHOLD, score_toxicity
from offerlake.workspace import materialize, new_scratch_path

END_ID = 1
NEIGHBOURS = 20
QUERY_STRIDE = 20
QUANTIZATION_SCALE = 64
PHRASE_SUPPORT = 100
PHRASE_WORDS = 5
PHRASES_PER_LANGUAGE = 2_000


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        repartition_if_small(docs), corpus.train_toxicity_model(docs, data_dir)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", corpus.is_toxicity_holdout().alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the training mix, with its source's size and target."""
    word_counts = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count().alias("n_words")
    )
    mix_plan = corpus.plan_training_mix(materialize(word_counts), sized_by="n_words")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def packed_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all token ids as Simple-8b shards, then read them back and return each document's offset and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    encoder = LibraryEncoder(
        resolve_tokenizer_path(corpus.WORD_TOKENIZER), by_word=True
    )
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, encoder, END_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate nearest neighbours, by inner product, of every twentieth embedding."""
    index = NeighbourIndex.build(
        filter_finite_vectors(read_table(spark, data_dir, "embeddings")), NEIGHBOURS
    )
    return index.search(F.col("vec_id") % QUERY_STRIDE == 0)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize all embeddings to integers and return the exact top-k by inner product for every twentieth one."""
    vectors = quantize(
        filter_finite_vectors(read_table(spark, data_dir, "embeddings")),
        QUANTIZATION_SCALE,
    )
    return exact_top_k(vectors, F.col("vec_id") % QUERY_STRIDE == 0, NEIGHBOURS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and neural models trained on six of seven folds."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    held_out = in_fold(2, 7)
    model = train_language_model(docs.where(~held_out))
    scored = score_documents(docs, model).withColumn(
        "train_tokens", F.lit(model.n_tokens).cast("bigint")
    )
    count_cols = ("n_tokens", "n_known", "train_tokens")
    return scored.select(
        "doc_id", held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's plaintext secrets, plus all `spans`, encoded or not."""
    scanned = scan_secrets(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    plaintext = F.filter("secrets", lambda finding: F.size(finding["encodings"]) == 0)
    counts = (
        F.size(plaintext) - F.size(F.array_remove(plaintext["kind"], kind))
        for kind in PATTERNS
    )
    return scanned.select(
        "doc_id",
        *(
            count.cast("bigint").alias(f"n_{kind}")
            for kind, count in zip(PATTERNS, counts)
        ),
        F.sha2(_format_findings(plaintext), 256).alias("base_sha256"),
        _format_findings(F.col("secrets")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and the digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(corpus.BYTE_TOKENIZER)
    return round_trip_documents(
        repartition_if_small(read_table(spark, data_dir, "documents")), tokenizer_path
    ).select(
        "doc_id",
        F.size("coded.token_ids").cast("bigint").alias("n_tokens"),
        "coded.ids_sha256",
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the lowest id among its near-duplicates."""
    groups = near_duplicate_groups(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it is `kept` under the thresholds for its language and source."""
    assessed = assess_quality(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    violations = F.array_join("broken_rules", ",").alias("broken_rules")
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", violations)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top frequent phrases by collocation score, excluding those subsumed by longer ones."""
    phrases = mine_phrases(
        repartition_if_small(read_table(spark, data_dir, "documents")),
        PHRASE_SUPPORT,
        PHRASE_WORDS,
    )
    ranked = top_collocations(score_collocations(phrases), PHRASES_PER_LANGUAGE)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _format_findings(findings: Column) -> Column:
    spans = F.transform(
        findings,
        lambda finding: F.concat_ws(
            ":", finding["kind"], finding["start"], finding["end"]
        ),
    )
    return F.array_join(spans, ",")
