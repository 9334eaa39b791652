"""Licence detection using sentence-matching rules (German, Manabe and Inoue, 2010).

Text is split into sentences, each normalised sentence is mapped to a known identifier, and the
sequence of identifiers is matched against ordered rules. The scan is a single projection of built-in
functions, so it needs no Python on the executors and no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.llm.license_rules import KEYWORDS, PREAMBLE, RULES, SENTENCES
from trisketch.llm.tasks import text_or_empty

UNKNOWN = "unknown"

# Split at terminal punctuation followed by whitespace, at a line without words, at a line-ending colon,
# and before a line that starts a notice. Other line breaks are treated as line wrapping.
_SENTENCE_END = (
    r"(?:[.!?](?<!\b[vV]\.)\s|:[ \t]*+\r?\n"
    r"|\n[^\p{L}\p{N}\n]*+(?:\n|(?=All [Rr]ights|Copyright|SPDX|Licen[sc]e:|Licen[sc]ed under|Released under)))"
)
_TAG_LINE = r"((?:SPDX-License-Identifier|Licen[sc]e):[^\n]*+)"
_OTHER = "."


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect licences and return ``doc_id, licenses, sentences, n_unknown`` for every row.

    ``licenses`` is sorted and deduplicated. ``sentences`` lists the identifiers of the known sentences in
    document order. ``n_unknown`` counts sentences that mention a licence but match no pattern, and so need
    manual review. The full text is scanned; null or empty text yields empty lists. Null and duplicate
    ``doc_id`` values are passed through, and other columns are ignored.
    """
    # Exploding a one-element array stops the optimizer from inlining an expensive expression at every use.
    lowered = docs.select("doc_id", text_or_empty()).select(
        "*", F.explode(F.array(F.lower("text"))).alias("lowered")
    )
    sentences = F.split(F.regexp_replace("text", _TAG_LINE, "$1. "), _SENTENCE_END)
    labels = F.transform(
        F.transform(sentences, _normalize_sentence), _classify_sentence
    )
    sequence = F.when(
        _has_keyword(F.col("lowered")), F.array_join(labels, "")
    ).otherwise("")
    collapsed = F.regexp_replace(sequence, r"\.{2,}", _OTHER)
    return lowered.select(
        "doc_id", F.explode(F.array(collapsed)).alias("sequence")
    ).select(
        "doc_id",
        _match_licenses(F.col("sequence")).alias("licenses"),
        F.regexp_extract_all("sequence", F.lit(f"<(?!{UNKNOWN}>)([^>]+)>")).alias(
            "sentences"
        ),
        F.regexp_count("sequence", F.lit(f"<{UNKNOWN}>"))
        .cast("long")
        .alias("n_unknown"),
    )


def _has_keyword(text: Column) -> Column:
    return F.greatest(*(text.contains(stem) for stem in KEYWORDS))


def _normalize_sentence(sentence: Column) -> Column:
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.replace(words, F.lit("licenc"), F.lit("licens"))


def _classify_sentence(sentence: Column) -> Column:
    """Return ``<identifier>`` for a licence sentence, ``.`` for any other, or an empty string for a list number."""
    label = F.when(F.length(sentence) <= 3, "").when(~_has_keyword(sentence), _OTHER)
    for name, pattern in SENTENCES.items():
        label = label.when(sentence.rlike(rf"\b(?:{pattern})\b"), f"<{name}>")
    return label.when(sentence.rlike(r"\blicense[ds]?\b"), f"<{UNKNOWN}>").otherwise(
        _OTHER
    )


def _match_licenses(sequence: Column) -> Column:
    def make_state(remaining: Column, licenses: Column) -> Column:
        return F.struct(remaining.alias("rest"), licenses.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        updated = make_state(
            F.regexp_replace(acc.rest, rule[1], F.lit(_OTHER)),
            F.array_append(acc.found, rule[0]),
        )
        return F.when(F.regexp_like(acc.rest, rule[1]), updated).otherwise(acc)

    rules = F.array(
        *(F.array(F.lit(name), F.lit(PREAMBLE + pattern)) for name, pattern in RULES)
    )
    empty_array = F.array().cast("array<string>")
    licenses = F.aggregate(rules, make_state(sequence, empty_array), apply_rule).found
    return F.when(
        sequence.contains("<"), F.array_sort(F.array_distinct(licenses))
    ).otherwise(empty_array)
