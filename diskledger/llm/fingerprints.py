"""Document fingerprints: a Merkle tree over paragraphs and sections.

Leaves are the digests of a text's paragraphs (lines). A section is a run of
paragraphs; it ends after a paragraph whose digest ends in 0, so an edit moves
no borders but those next to it. A section's digest is that of its paragraphs'
digests, and the root that of the sections'. Equal roots mean equal texts; where
roots differ, only the differing sections have to be followed down.

Below the paragraphs, each short run of words leaves a print. A run ends after a
word whose hash says so, about every fourth, so words that are added or removed
change the prints next to them only. The prints tell how much two texts have in
common, also inside long paragraphs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word with the white space after it. Longer stretches without white space are cut after certain characters.
_ENDS = r"aeiouAEIOU048\x{80}-\x{10FFFF}"
_WORD = rf"\S{{1,32}}+(?!\S)\s*+|[^\s{_ENDS}]{{0,63}}+[{_ENDS}]\s*+|\S{{1,64}}+\s*+|\s++"
# Hashes of words up to one that ends in 0, 4, 8 or C. Where the same few words repeat without
# such a one, a run ends after 13: a prime, so that its runs begin at each of these words in turn.
_RUN = r"(?:[0-9A-F]*[^048C ] ){0,12}[0-9A-F]+ "
_PRINT = 6  # hexadecimal digits of a run's print


def _paragraphs(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), r"(?<=\n)")


def merkle_tree(text: str | Column) -> Column:
    """Struct of root, sections (array of digest and paragraphs: array of digests). A null text counts as empty."""
    digests = F.concat_ws(" ", F.transform(_paragraphs(F.col(text) if isinstance(text, str) else text), F.md5))
    sections = F.transform(
        F.split(digests, "(?<=0) "), lambda s: F.struct(F.md5(s).alias("digest"), F.split(s, " ").alias("paragraphs"))
    )
    return F.struct(F.sha2(F.concat_ws(" ", F.transform(F.split(digests, "(?<=0) "), F.md5)), 256).alias("root"), sections.alias("sections"))


def changed_paragraphs(tree: Column, other: Column) -> Column:
    """Numbers (from 0) of the paragraphs of ``tree`` that ``other`` does not have; empty when the roots agree."""
    known = F.transform(other["sections"], lambda s: s["digest"])
    theirs = F.flatten(F.transform(other["sections"], lambda s: s["paragraphs"]))
    # Paragraphs of sections that both have are passed over without a look at their digests.
    marked = F.flatten(
        F.transform(
            tree["sections"],
            lambda s: F.when(F.array_contains(known, s["digest"]), F.transform(s["paragraphs"], lambda p: F.lit(False))).otherwise(
                F.transform(s["paragraphs"], lambda p: ~F.array_contains(theirs, p))
            ),
        )
    )
    numbered = F.transform(marked, lambda new, i: F.when(new, i))
    return F.when(tree["root"] == other["root"], F.array().cast("array<int>")).otherwise(F.filter(numbered, lambda i: i.isNotNull()))


def prints(text: Column) -> Column:
    """A number of 24 bits for each run of words, in order."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), F.lit(0))
    hashes = F.array_join(F.transform(words, lambda w: F.concat(F.hex(F.crc32(w.cast("binary"))), F.lit(" "))), "")
    runs = F.regexp_extract_all(hashes, F.lit(_RUN), F.lit(0))
    return F.transform(runs, lambda r: F.crc32(r.cast("binary")).bitwiseAND(0xFFFFFF).cast("int"))


def fingerprint(text: Column, pieces: Column) -> Column:
    """The root of the text's tree, a hyphen, and its prints."""
    digits = F.transform(pieces, lambda p: F.lpad(F.hex(p), _PRINT, "0"))
    return F.concat(merkle_tree(text)["root"], F.lit("-"), F.array_join(digits, ""))


def likeness(pieces: Column, others: Column) -> Column:
    """How much two texts have in common by their prints, from 0 to 1.

    The share of prints that stand in the same place, or that occur in both
    texts, whichever is greater. Two texts without prints are alike.
    """
    longer = F.greatest(F.size(pieces), F.size(others))
    in_place = F.size(F.filter(F.zip_with(pieces, others, lambda a, b: a == b), lambda same: same)) / longer
    own, their = F.size(F.array_distinct(pieces)), F.size(F.array_distinct(others))
    in_both = 2 * F.size(F.array_intersect(pieces, others)) / (own + their)
    return F.when(longer == 0, 1.0).otherwise(F.greatest(in_place, in_both))


def fingerprint_versions(texts: DataFrame) -> DataFrame:
    """Fingerprints of texts and their edited versions, and how alike they are.

    ``texts`` has doc_id, text, edited and next_text; null texts count as empty.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness of the text to the other two).
    """
    body = texts.select("doc_id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "edited", "next_text")))
    printed = body.withColumns({f"{c}_prints": prints(F.col(c)) for c in ("text", "edited", "next_text")})
    return printed.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("text"), F.col("text_prints")).alias("fingerprint"),
        fingerprint(F.col("edited"), F.col("edited_prints")).alias("edited_fingerprint"),
        likeness(F.col("text_prints"), F.col("edited_prints")).alias("near_edited"),
        likeness(F.col("text_prints"), F.col("next_text_prints")).alias("near_next"),
    )
