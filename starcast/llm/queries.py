"""Report queries that run each corpus operator on a full table with its production settings.

They return counts and digests instead of texts and token IDs, so that runs are cheap to compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    floor,
    get,
    lag,
    length,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zeroifnull,
    zip_with,
)

from starcast.llm import credentials, personal_data, text_measures
from starcast.llm.bpe import BytePairCodec
from starcast.llm.chat_template import LOSS_ROLE, ChatTemplate, format_reply_trees
from starcast.llm.language import LanguageModel
from starcast.llm.main_text import extract_main_text
from starcast.llm.maxscore import quantize_vectors, top_k_search
from starcast.llm.merkle import Manifest, compute_root_from_proof, leaf_hash
from starcast.llm.near_duplicates import similarity_components
from starcast.llm.packing import (
    Limits,
    cut,
    build_document_examples,
    build_instruction_examples,
    pack_pieces,
)
from starcast.llm.quality import MAX_REPEAT_PERCENT, MIN_WORDS, Cascade
from starcast.llm.reply_trees import to_reply_chains
from starcast.llm.shingles import Similarity
from starcast.llm.spans import SpanScanner
from starcast.llm.staging import stage
from starcast.llm.starter_labels import personal_data_labels, secret_labels
from starcast.llm.tokens import JsonTokenizer, token_count, resolve_vocabulary_path
from starcast.llm.urls import UrlRule, classify_urls
from starcast.llm.whitening import Whitener, is_valid_vector
from starcast.sources.inputs import Inputs

PACKING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
INSTRUCTION_LIMITS = Limits(tokens=1024, segments=8, loss_tokens=512)
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def corpus_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `pages`, `embeddings` or `conversations` table from `sf_dir`."""
    return spark.read.parquet(Inputs(spark, sf_dir).path(table_name))


def packed_documents(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token ID checksum."""
    pieces = document_pieces(corpus_table(spark, sf_dir, "documents"), tokenizer_dir)
    return pack_pieces(pieces.drop("ids")).drop("loss_tokens")


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and split documents for packing, returning each piece's `ids` and their checksum."""
    tokenizer = JsonTokenizer(
        docs.sparkSession, resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    )
    pieces = cut(
        build_document_examples(
            docs.select("doc_id", "text"), tokenizer.encode, END_OF_DOCUMENT
        )
    )
    checksum = crc32("ids").alias("ids_crc32")
    doc_tokens = col("example_tokens").alias("doc_tokens")
    return pieces.select(
        "doc_id", "start", "length", checksum, doc_tokens, "loss_tokens", "ids"
    )


def packed_conversations(
    spark: SparkSession,
    sf_dir: str,
    limits: Limits = INSTRUCTION_LIMITS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack each reply, with the preceding turn as its prompt, and return each piece's position.

    The default limits allow at most half of a sequence to contribute to the loss.
    """
    tokenizer = JsonTokenizer(
        spark, resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    )
    prompt = lag("text").over(Window.partitionBy("tree_id").orderBy("message_id"))
    turns = to_reply_chains(corpus_table(spark, sf_dir, "conversations")).withColumn(
        "prompt", prompt
    )
    replies = turns.filter(col("role") == LOSS_ROLE).withColumnsRenamed(
        {"tree_id": "conv_id", "text": "response"}
    )
    pieces = cut(
        build_instruction_examples(replies, tokenizer.encode, END_OF_DOCUMENT), limits
    )
    return pack_pieces(
        pieces.select("conv_id", "message_id", "start", "length", "loss_tokens"), limits
    )


def url_report(
    pages: DataFrame, block_list: DataFrame, rules: Sequence[UrlRule] = URL_RULES
) -> DataFrame:
    """Return each page's host, path, matching rule and verdict, and whether its URL is in the block list."""
    classified = classify_urls(pages.select("page_id", "url"), block_list, rules)
    return classified.select("page_id", "host", "path", "rule", "verdict", "listed")


def personal_data_findings(
    spark: SparkSession, sf_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Detect PII in each document, using a saved scanner if given or else one trained on the starter labels."""
    scanner_cls = personal_data.PersonalDataScanner
    scanner = (
        scanner_cls.load(spark, model_folder)
        if model_folder
        else scanner_cls.fit(personal_data_labels(spark))
    )
    return findings_report(
        corpus_table(spark, sf_dir, "documents"), scanner, personal_data.RULE_KINDS
    )


def secret_findings(
    spark: SparkSession, sf_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Detect secrets in each document, using a saved scanner if given or else one trained on the starter labels."""
    scanner_cls = credentials.SecretScanner
    scanner = (
        scanner_cls.load(spark, model_folder)
        if model_folder
        else scanner_cls.fit(secret_labels(spark))
    )
    return findings_report(
        corpus_table(spark, sf_dir, "documents"), scanner, credentials.RULE_KINDS
    )


def findings_report(
    docs: DataFrame, scanner: SpanScanner, rule_kinds: Sequence[str]
) -> DataFrame:
    """Return, per document, counts by kind and a digest of the rule-based spans, plus all `spans` as `kind:start:end`."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("found", lambda span: span.by_rule)
    digest = sha2(format_spans(rule_spans), 256).alias("base_sha256")
    spans = format_spans("found").alias("spans")
    scanned = docs.select("doc_id", scanner.find("text").alias("found"))
    return scanned.select("doc_id", *map(count_rule_spans, rule_kinds), digest, spans)


def jaccard_components(
    spark: SparkSession, sf_dir: str, count_links: bool = False
) -> DataFrame:
    """Return each document's component at 85% Jaccard similarity of 4-word shingles, and optionally its link count."""
    return similarity_components(
        corpus_table(spark, sf_dir, "documents"),
        Similarity(words=4, percent=85),
        count_links,
    )


def token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded bytes."""
    codec = BytePairCodec.from_file(
        spark, resolve_vocabulary_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    round_tripped = corpus_table(spark, sf_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return round_tripped.select(
        "doc_id",
        token_count("coded.ids").alias("n_tokens"),
        sha2("coded.ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = corpus_table(spark, sf_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("guess.lang").alias("lang_pred"),
        "guess.score",
    )


def nearest_embeddings(
    spark: SparkSession, sf_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top `k` neighbors by inner product for each vector whose ID is a multiple of `query_every`."""
    vectors = quantize_vectors(
        corpus_table(spark, sf_dir, "embeddings"), "vec_id", "embedding"
    )
    return top_k_search(
        vectors.filter(col("id") % query_every == 0), vectors, k
    ).withColumnRenamed("id", "vec_id")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(
        corpus_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_template_blocks"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    docs = corpus_table(spark, sf_dir, "documents")
    m = text_measures
    measures = m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words
    verdict = Cascade.tuned(docs, report=measures).judge("text", measures)
    n_words = col("n_words")
    evaluated = docs.select("doc_id", verdict.alias("verdict")).select(
        "doc_id", "verdict.*"
    )
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return evaluated.select(
        "doc_id",
        *(measure.__name__ for measure in measures),
        base_failed.alias("base_failed"),
        "kept",
    )


def chat_round_trip(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each conversation, parse it back, and return digests of its turns and of the text in its loss spans."""
    formatted = format_reply_trees(to_reply_chains(turns), template=template)
    parsed = formatted.select(
        col("tree_id").alias("conv_id"),
        template.turns_of("text").alias("turns"),
        template.learned_text("text", "loss_spans").alias("learned"),
        length("text").cast("long").alias("formatted_chars"),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def whitened_embeddings(
    spark: SparkSession, sf_dir: str, n_components: int = 16
) -> DataFrame:
    """Quantize embeddings to an integer grid and whiten them along the top principal components of the distinct points.

    `deviation` is the exact squared distance from the mean of the `n` distinct points, multiplied by
    `n` squared; it is null on 64-bit overflow. Null vectors, and vectors with a null or out-of-range
    element, are dropped.
    """
    quantized = transform(
        "embedding", lambda c: floor(c.cast("double") * GRID_STEPS) + GRID_ORIGIN
    )
    is_valid = is_valid_vector("embedding", (2.0**63 - 2 * GRID_ORIGIN) / GRID_STEPS)
    points = stage(
        corpus_table(spark, sf_dir, "embeddings")
        .filter(is_valid)
        .select("vec_id", quantized.alias("x"))
    )
    distinct_points = stage(points.select("x").distinct())
    model = Whitener.fit(distinct_points, "x", n_components)

    dimension_totals = (
        distinct_points.select(posexplode("x"))
        .groupBy("pos")
        .agg(try_sum("col"))
        .collect()
    )
    sum_vector = array(*(lit(total) for _, total in sorted(dimension_totals))).cast(
        "array<long>"
    )
    n = lit(model.n).cast("long")
    scaled_diffs = zip_with(
        "x",
        sum_vector,
        lambda x, total: try_subtract(try_multiply(n, zeroifnull(x)), total),
    )
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    whitened = points.select(
        "vec_id",
        deviation.alias("deviation"),
        model.transform("x").alias("coordinates"),
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("coordinates").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained), "place").alias("explained"),
        lit(model.identity_error(distinct_points, "x")).alias("identity_error"),
    )


def manifest_audit(docs: DataFrame, presented_leaf: Column) -> DataFrame:
    """Build a Merkle manifest of documents by language and verify each presented leaf against its inclusion proof.

    Where `presented_leaf` is null, the document's own leaf hash is verified.
    """
    leaves = docs.select(
        "doc_id",
        "lang",
        leaf_hash(DOCUMENT_FIELDS).alias("leaf"),
        presented_leaf.alias("presented"),
    )
    manifest = Manifest.of(leaves, "doc_id", "lang")
    sibling_hashes = array_join(
        transform("proof", lambda step: concat(step.before, step.after)), ""
    )
    return manifest.entries.select(
        "doc_id",
        "leaf",
        "subroot",
        lit(manifest.root).cast("string").alias("root"),
        sha2(sibling_hashes, 256).alias("proof_sha256"),
        compute_root_from_proof(coalesce("presented", "leaf")).alias("folded_root"),
    ).withColumn("verified", col("folded_root") == col("root"))
