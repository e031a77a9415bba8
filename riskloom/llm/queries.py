"""Predefined corpus reports. Each takes a SparkSession and a directory of corpus tables, and returns a DataFrame."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.language import fit_language_model, identify_language
from riskloom.llm.license_templates import FAMILY_NAMES
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.minhash import find_near_duplicates
from riskloom.llm.neighbours import nearest_neighbours
from riskloom.llm.packing import pack_pieces
from riskloom.llm.repeats import remove_repeated_substrings
from riskloom.llm.sentence_pieces import decode_pieces, encode_pieces
from riskloom.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from riskloom.llm.toxicity import score_toxicity
from riskloom.llm.toxicity_training import fit_toxicity_model
from riskloom.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's license family mentions (the base matches), matched labels and highest similarity."""
    families = [template.label for template in FAMILY_NAMES]
    scanned = scan_licenses(read_table(spark, sf_dir, "documents"))
    scanned = scanned.withColumn(
        "base", F.filter("matches", lambda match: match.label.isin(families))
    )
    return scanned.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.similarity), 0D) AS score",
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign document pieces to 2,048-token sequences, replacing each piece's token ids with a checksum."""
    pieces = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the packing plan for all documents."""
    return packing_plan(read_table(spark, sf_dir, "documents"))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. The third of the documents marked ``held_out`` is excluded from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _fold(3) == 1
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    language = F.col("language")
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        language.lang.alias("lang_pred"),
        *(language[name].alias(name) for name in ("score", "margin", "accepted")),
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by cosine similarity, excluding self-matches."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for the fifth marked ``held_out`` are excluded from training."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    held_out = _fold(5) == 0
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels.filter(~held_out)))
    predicted = F.col("toxicity.toxic").cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "toxicity.score",
        predicted,
        "toxicity.clauses",
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in 200-byte substrings repeated in the corpus, and hash the remaining bytes."""
    cleaned = remove_repeated_substrings(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("deduplicated.kept")).alias("n_removed"),
        F.size("deduplicated.spans").cast("long").alias("n_spans"),
        F.sha2("deduplicated.kept", 256).alias("kept_sha256"),
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's SentencePiece token count and the digests of its token ids and decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    encoded = encode_pieces(read_table(spark, sf_dir, "documents"), model_path).select(
        "doc_id", "pieces.ids"
    )
    return decode_pieces(encoded, model_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains the document."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))


def _fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
