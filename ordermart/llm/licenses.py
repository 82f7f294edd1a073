"""Finding licence notices with a positional index of rare words, in built-in functions only.

One pass counts in how many documents each word of the templates occurs. Each template is then
indexed under the words of highest inverse document frequency (IDF) in its longest key phrase.
A second pass looks up a document's rare words. Each posting proposes a start for its template, the
proposals of a template's words are intersected, and the survivors are checked for all key phrases.
Indexed words are mandatory, so no notice is missed. Texts are never shuffled.

Words are runs of digits, letters and non-ASCII characters, with A to Z folded. Every input row,
also a repeated one or one without id, gets one result row. A null text is empty and matches
nothing. Other columns are ignored.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    floor,
    forall,
    get,
    lit,
    map_from_arrays,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from ordermart.llm.license_templates import TEMPLATES, Template

INDEXED_WORDS = 3


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, slack: int = 8
) -> DataFrame:
    """`doc_id`, `n_words` and `matches`, an array of (`start`, `template`, `label`, `score`).

    `start` is the number, from 0, of the first word of the longest key phrase. The rest of a notice
    may lie up to `slack` words off its place, which leaves room for names and years. `score` is
    the IDF-weighted share of the template's words that were found there.
    """
    split = docs.select("doc_id", _tokenize("text").alias("words"))
    idf = _inverse_frequencies(
        split, sorted({word for t in templates for word in t.words})
    )
    postings = _postings(templates, idf)
    catalogue = array(
        *(_template_metadata(template, idf, slack) for template in templates)
    )
    return (
        split.withColumn("rare", array_intersect("words", lit(list(postings))))
        .withColumn("proposals", _candidate_matches(postings, len(templates)))
        .select(
            "doc_id",
            size("words").cast("long").alias("n_words"),
            _verified(_fully_matched_candidates(), catalogue, len(templates)).alias(
                "matches"
            ),
        )
    )


def _tokenize(text: str) -> Column:
    """Splitting at one kind of blank is several times faster than matching a pattern."""
    changed = [
        char for char in map(chr, range(128)) if not (char.islower() or char.isdigit())
    ]
    replacements = "".join(char.lower() if char.isupper() else " " for char in changed)
    plain = translate(coalesce(text, lit("")), "".join(changed), replacements)
    return array_remove(F.split(plain, " "), "")


def _inverse_frequencies(split: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """The IDF of each word. The empty word is added to every document, to count the documents."""
    present = array_append(array_intersect("words", lit(vocabulary)), "")
    counts = dict(
        split.select(explode(present).alias("word")).groupBy("word").count().collect()
    )
    return {
        w: math.log((counts.get("", 0) + 2) / (counts.get(w, 0) + 1))
        for w in vocabulary
    }


def _postings(
    templates: Sequence[Template], idf: Mapping[str, float]
) -> dict[str, list[tuple[int, int, int]]]:
    """Per rare word: its rank in a template, that template, and its position in the phrase."""
    postings = defaultdict(list)
    for number, template in enumerate(templates):
        _, phrase = template.longest_phrase
        rarest = sorted(enumerate(phrase), key=lambda placed: -idf[placed[1]])
        for rank in range(INDEXED_WORDS):
            position, word = rarest[rank % len(rarest)]
            postings[word].append((rank, number, position))
    return postings


def _candidate_matches(
    postings: Mapping[str, list[tuple[int, int, int]]], n_templates: int
) -> Column:
    """One (`rank`, `place`) per rare word and posting. A place is a start and template in one."""
    lists = [
        array(
            *(
                _literal_struct(rank=rank, template=t, position=at)
                for rank, t, at in found
            )
        )
        for found in postings.values()
    ]
    index = map_from_arrays(lit(list(postings)), array(*lists))

    def propose(word: Column, at: Column) -> Column:
        def proposal(posting: Column) -> Column:
            start = (at - posting["position"]).cast("long")
            return _literal_struct(
                rank=posting["rank"], place=start * n_templates + posting["template"]
            )

        return when(array_contains("rare", word), transform(index[word], proposal))

    searched = when(size("rare") > 0, col("words")).otherwise(col("rare"))
    return flatten(array_compact(transform(searched, propose)))


def _fully_matched_candidates() -> Column:
    """The places that all indexed words of their template propose."""

    def proposed_by(rank: int) -> Column:
        return F.filter("proposals", lambda p: (p["rank"] == rank) & (p["place"] >= 0))[
            "place"
        ]

    return sort_array(reduce(array_intersect, map(proposed_by, range(INDEXED_WORDS))))


def _template_metadata(
    template: Template, idf: Mapping[str, float], slack: int
) -> Column:
    """What verification needs to know of a template."""
    position, phrase = template.longest_phrase
    distinct = sorted(set(template.words))
    return _literal_struct(
        name=template.name,
        label=template.label,
        indexed=phrase,
        mandatory=[f" {' '.join(words)} " for _, words in template.key_phrases],
        before=position + slack,
        after=len(template.words) - position + slack,
        words=distinct,
        weights=[idf[word] for word in distinct],
    )


def _verified(places: Column, catalogue: Column, n_templates: int) -> Column:
    def surroundings(place: Column) -> Column:
        start = floor(place / n_templates)
        entry = catalogue[place % n_templates]
        near = _slice_words(start - entry["before"], start + entry["after"])
        return _literal_struct(start=start, entry=entry, near=near)

    def has_key_phrases(found: Column) -> Column:
        indexed = found["entry"]["indexed"]
        mandatory = found["entry"]["mandatory"]
        nearby = concat(lit(" "), array_join(found["near"], " "), lit(" "))
        in_place = (
            _slice_words(found["start"], found["start"] + size(indexed)) == indexed
        )
        return in_place & forall(mandatory, lambda phrase: nearby.contains(phrase))

    def match(found: Column) -> Column:
        entry = found["entry"]
        earned = zip_with(
            entry["words"],
            entry["weights"],
            lambda word, weight: weight
            * array_contains(found["near"], word).cast("int"),
        )
        return _literal_struct(
            start=found["start"],
            template=entry["name"],
            label=entry["label"],
            score=_array_sum(earned) / _array_sum(entry["weights"]),
        )

    return transform(F.filter(transform(places, surroundings), has_key_phrases), match)


def _slice_words(first: Column, end: Column) -> Column:
    """The words from one position up to another. `slice` would copy all words for each match."""
    positions = sequence(first.cast("int"), end.cast("int") - 1)
    return array_compact(transform(positions, lambda at: get("words", at)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda so_far, value: so_far + value)


def _literal_struct(**fields: object) -> Column:
    return struct(*(lit(value).alias(name) for name, value in fields.items()))
