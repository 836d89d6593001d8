"""Licence detection with ordered signature rules, in DataFrame functions only.

Rules run sentence by sentence: only on those with an anchor word, and there only if the rule's
own keyword occurs. A detection
within the span of another one with higher priority is dropped, so the most telling signature
of each place stays.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables.llm.license_rules import ANCHORS, NOTICE_GAP, rules

LETTER = r"0-9A-Za-z\u0080-\x{10FFFF}"
WORD = f"[{LETTER}]+"
GAP = f"[^{LETTER}]+"
SENTENCE_END = r"(?<=[.!?])\s+|\n\s*\n"
#: Sentences of more characters than a block and what is looked at around it are scanned block by
#: block. No rule's own words take up more than that surrounding.
BLOCK, AROUND = 1024, 1024
#: Phrases that name a licence wherever their words stand next to each other, by first letter.
PHRASES = {"g": ("gpl", "gnu general public license"), "a": ("apache", "apache license"), "c": ("cc-by", "cc by"), "m": ("mit", "mit license")}
PHRASE = f"(?i)(?<![{LETTER}])(?:{'|'.join(words.replace(' ', GAP) for _, words in PHRASES.values())})(?![{LETTER}])"


def _spans(text: Column, rule: Column) -> Column:
    """Detections of one rule: where each match starts and ends, from the lengths of matches and of the text between them."""
    matches, between = F.regexp_extract_all(text, rule.pattern, F.lit(0)), F.split(text, rule.pattern)
    lengths = F.arrays_zip(F.transform(between, F.length).alias("before"), F.transform(matches, F.length).alias("size"))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, stop: int>>)").alias("found"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + piece["before"]
        stop = begin + F.coalesce(piece["size"], F.lit(0))
        found = F.when(piece["size"] > 0, F.concat(state["found"], F.array(F.struct(begin.alias("start"), stop.alias("stop"))))).otherwise(state["found"])
        return F.struct(stop.alias("at"), found.alias("found"))

    return F.transform(
        F.aggregate(lengths, start, step, lambda state: state["found"]),
        lambda span: F.struct(span.start.alias("start"), span.stop.alias("stop"), rule.priority.alias("priority"), rule.label.alias("label"), rule.weight.alias("weight")),
    )


def _windows(sentence: Column) -> Column:
    """The sentence; a long one in blocks, each with what stands around it. Detections count that start from first up to last.

    So the work grows with a sentence's length, not with the square of the detections in it.
    """

    def window(before: Column, own: Column, after: Column) -> Column:
        text = F.concat(before, own, after)
        return F.struct(text.alias("text"), F.lower(text).alias("lower"), F.length(before).alias("first"), (F.length(before) + F.length(own)).alias("last"))

    def around(blocks: Column) -> Column:
        before = lambda i: F.when(i > 0, F.right(F.get(blocks, i - 1), F.lit(AROUND))).otherwise("")
        after = lambda i: F.coalesce(F.left(F.get(blocks, i + 1), F.lit(AROUND)), F.lit(""))
        return F.transform(blocks, lambda block, i: window(before(i), block, after(i)))

    blocks = F.regexp_extract_all(sentence, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    whole = F.array(window(F.lit(""), sentence, F.lit("")))
    return F.when(F.length(sentence) <= BLOCK + 2 * AROUND, whole).otherwise(F.flatten(F.transform(F.array(blocks), around)))


def detections(text: Column) -> Column:
    """Detections (start, stop, priority, label, weight) in a text's sentences that no other one with higher priority contains."""
    anchor = F.lit("(?i)(?:" + "|".join(ANCHORS).replace(" ", NOTICE_GAP) + ")")
    fields = "array<struct<label: string, keyword: string, pattern: string, priority: int, weight: double>>"
    table = F.from_json(F.lit(json.dumps([asdict(rule) | {"pattern": f"(?i){rule.pattern}"} for rule in rules()])), fields)
    sentences = F.filter(F.split(text, SENTENCE_END), lambda part: F.rlike(part, anchor))
    windows = F.filter(F.flatten(F.transform(sentences, _windows)), lambda window: F.rlike(window["text"], anchor))

    def found(window: Column) -> Column:
        tried = F.filter(table, lambda rule: F.contains(window.lower, rule.keyword))
        return F.struct(window.first.alias("first"), window.last.alias("last"), F.flatten(F.transform(tried, lambda rule: _spans(window["text"], rule))).alias("spans"))

    def outer(window: Column) -> Column:
        own = F.filter(window.spans, lambda x: (x.start >= window.first) & (x.start < window.last))
        return F.filter(own, lambda x: ~F.exists(window.spans, lambda y: (y.start <= x.start) & (y.stop >= x.stop) & (y.priority > x.priority)))

    return F.when(F.rlike(text, anchor), F.flatten(F.transform(F.transform(windows, found), outer)))


def with_licenses(docs: DataFrame, column: str = "licenses") -> DataFrame:
    """docs with a struct of what their texts say about licences; a column of that name is replaced.

    n_words; n_base: places where the words of a base phrase stand next to each other; first_word
    and last_word: where the first and last of them start, from 0, else null; base_labels; labels:
    those and the labels of detections, distinct, sorted, joined by commas; score: how sure the
    surest detection is, 0 without any. Null or empty texts have no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = lambda part: F.regexp_count(part, F.lit(WORD))
    free = "_" * (1 + max(map(len, [*docs.columns, column])))  # names that no column has
    names = [free + part for part in ("n_words", "places", "rest", "found")]  # apart, so that each is worked out once
    phrased = F.rlike(text, F.lit(PHRASE))
    scanned = docs.withColumns(
        dict(
            zip(
                names,
                [
                    words(text),
                    F.when(phrased, F.regexp_extract_all(text, F.lit(PHRASE), F.lit(0))).otherwise(F.expr("cast(array() as array<string>)")),
                    F.when(phrased, F.split(text, PHRASE)),
                    detections(text),
                ],
            )
        )
    )
    n_words, places, rest, found = map(F.col, names)
    label = F.create_map(*(F.lit(x) for first, (name, _) in PHRASES.items() for x in (first, name)))
    base_labels = F.array_distinct(F.transform(places, lambda place: F.element_at(label, F.lower(F.substring(place, 1, 1)))))
    extra = F.coalesce(F.transform(found, lambda x: x.label), F.expr("cast(array() as array<string>)"))
    some = F.size(places) > 0
    surest = F.coalesce(F.array_max(F.transform(found, lambda x: x.weight)), F.lit(0.0))
    return scanned.withColumn(
        column,
        F.struct(
            n_words.cast("long").alias("n_words"),
            F.size(places).cast("long").alias("n_base"),
            F.when(some, words(F.element_at(rest, 1))).cast("long").alias("first_word"),
            F.when(some, n_words - words(F.element_at(rest, -1)) - words(F.element_at(places, -1))).cast("long").alias("last_word"),
            F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.array_distinct(F.concat(base_labels, extra))), ",").alias("labels"),
            F.greatest(surest, F.when(some, 0.5).otherwise(0.0)).alias("score"),
        ),
    ).drop(*names)
