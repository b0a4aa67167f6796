"""Group free-text titles that refer to the same job and seniority level.

A title is a job name surrounded by extra text: seniority, employers, teams, locations, requisition numbers and
marketing copy. The part that holds the job name is inferred from the other titles. Its words are translated,
abbreviations are expanded, and the results are compared as word sets.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_union,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    initcap,
    isnotnull,
    isnull,
    lit,
    ln,
    lower,
    max_by,
    posexplode,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    transform,
    try_element_at,
    when,
)

from starloom.functions.rows import fingerprint
from starloom.functions.text import coalesce_unknown, strip_accents, words
from starloom.operators.joins import lookup
from starloom.operators.keys import assign_surrogate_keys
from starloom.operators.profiling import value_counts
from starloom.plans.postings import read_raw_postings
from starloom.sources.scratch import materialize

# Seniority levels, highest first. A title that contains several is assigned the highest.
SENIORITY_LEVELS = ("principal", "lead", "senior", "junior", "trainee")

# English job words with their abbreviations and translations, in lower case and without accents.
GLOSSARY = {
    "administrator": "admin administrateur administrador",
    "analyst": "analyste analista analytiker аналитик",
    "architect": "architecte arquitecto architekt",
    "associate": "assoc",
    "consultant": "consultor berater",
    "data": "donnees datos daten данных",
    "developer": "dev developpeur desarrollador entwickler разработчик",
    "engineer": "eng engr ingenieur ingeniero инженер",
    "junior": "jr jnr",
    "manager": "mgr",
    "researcher": "chercheur investigador forscher",
    "scientist": "scientifique cientifico wissenschaftler",
    "senior": "sr snr",
    "statistician": "statisticien estadistico statistiker",
    "survey": "enquete encuesta umfrage 調査",
    "technician": "technicien tecnico techniker",
    "trainee": "intern stagiaire praktikant",
    "warehouse": "entrepot almacen",
}

# Grades, stop words and calls to action, which do not affect the job name.
NOISE_WORDS = (
    "i",
    "ii",
    "iii",
    "iv",
    "de",
    "of",
    "the",
    "ref",
    "new",
    "urgent",
    "hybrid",
    "remote",
)

# Delimiters between a job name and extra text: brackets, punctuation, a line break, a spaced dash, "in" or "at".
_SEPARATOR_PATTERN = (
    r'[()\[\]{}|,;:"!\\\v]|(?<!\p{L})#|#(?=\d)|\h[-–—/]+\h|\h(?:in|at)\h'
)

# A name is treated as a variant of its prefix if that prefix is itself a name at least this many times as frequent.
DOMINANCE_RATIO = 20

_TITLE_HASH_COLUMNS = ("title_high", "title_low")


def _normalize_words(text: Column, glossary: Mapping[str, str]) -> Column:
    entries = ",".join(
        f"{word}:{canonical}"
        for canonical, variants in glossary.items()
        for word in variants.split()
    )
    translations = str_to_map(lit(entries))
    without_codes = F.filter(words(text), lambda word: ~word.rlike(r"\d{4}"))
    return transform(
        without_codes, lambda word: coalesce(try_element_at(translations, word), word)
    )


def _word_set_key(tokens: Column | str) -> Column:
    return array_join(sort_array(tokens), " ")


def _parse_titles(titles: DataFrame, glossary: Mapping[str, str]) -> DataFrame:
    """Add ``parts`` (segments with content ``words``, plus their ``levels``) and ``loose_levels`` from the rest."""

    def parse_segment(text: Column) -> Column:
        tokens = _normalize_words(text, glossary)
        content_words = array_except(tokens, lit([*NOISE_WORDS, *SENIORITY_LEVELS]))
        return struct(
            content_words.alias("words"),
            array_intersect(tokens, lit(list(SENIORITY_LEVELS))).alias("levels"),
        )

    segments = transform(
        split(strip_accents(lower("job_title")), _SEPARATOR_PATTERN), parse_segment
    )
    return titles.withColumns(
        {"pieces": segments, **fingerprint(["job_title"], into=_TITLE_HASH_COLUMNS)}
    ).select(
        *titles.columns,
        *_TITLE_HASH_COLUMNS,
        F.filter("pieces", lambda segment: size(segment["words"]) > 0).alias("parts"),
        flatten(
            F.filter("pieces", lambda segment: size(segment["words"]) == 0)["levels"]
        ).alias("loose_levels"),
    )


def _select_best_parses(
    parsed_titles: DataFrame, glossary: Mapping[str, str]
) -> DataFrame:
    """Return the ``words`` and ``levels`` of the best job name candidate, if any, for each multi-part title.

    A part or pair of adjacent parts qualifies if it matches a single-part title; matches rank by length, then by
    posting count. As a fallback, parts are scored by how often their words end single-part titles, with a boost for
    glossary words; one occurrence alone scores zero. Ties go to the earlier part.
    """
    single_part_titles = parsed_titles.filter(size("parts") == 1).select(
        col("parts")[0]["words"].alias("words"), "postings"
    )
    name_counts = single_part_titles.groupBy(
        _word_set_key("words").alias("word_set")
    ).agg(F.sum("postings").alias("uses"))
    last_word_counts = single_part_titles.groupBy(
        element_at("words", -1).alias("word")
    ).agg(F.sum("postings").alias("uses"))

    def merge_with_next(part: Column, index: Column) -> Column:
        next_part = get("parts", index + 1)
        return struct(
            *[
                array_union(part[field], next_part[field]).alias(field)
                for field in ("words", "levels")
            ]
        )

    def explode_candidates(candidates: Column | str) -> DataFrame:
        exploded = parsed_titles.filter(size("parts") > 1).select(
            *_TITLE_HASH_COLUMNS, posexplode(candidates)
        )
        return exploded.select(
            *_TITLE_HASH_COLUMNS, (-col("pos")).alias("earliness"), "col.*"
        ).dropna()

    all_candidates = explode_candidates(
        concat("parts", transform("parts", merge_with_next))
    ).withColumn("word_set", _word_set_key("words"))
    name_matches = lookup(
        all_candidates, materialize(name_counts), ["word_set"], "inner"
    ).withColumn("length", size("words"))
    part_words = lookup(
        explode_candidates("parts").withColumn("word", explode("words")),
        materialize(last_word_counts),
        ["word"],
    )
    word_score = ln(
        greatest("uses", lit(1))
        * when(col("word").isin(list(glossary)), DOMINANCE_RATIO).otherwise(1)
    )
    part_scores = (
        part_words.groupBy(*_TITLE_HASH_COLUMNS, "earliness")
        .agg(avg(word_score).alias("uses"))
        .filter("uses > 0")
    )
    fallback_matches = (
        explode_candidates("parts")
        .join(part_scores, [*_TITLE_HASH_COLUMNS, "earliness"])
        .withColumn("length", lit(0))
    )
    ranking = struct("length", F.round("uses", 9), "earliness", "words", "levels")
    best_parses = (
        name_matches.drop("word_set")
        .unionByName(fallback_matches)
        .groupBy(*_TITLE_HASH_COLUMNS)
        .agg(F.max(ranking).alias("best"))
    )
    return best_parses.select(*_TITLE_HASH_COLUMNS, "best.words", "best.levels")


def _with_head_and_level(titles: DataFrame, glossary: Mapping[str, str]) -> DataFrame:
    """Add ``head`` (the job name's words) and ``level`` (seniority found in the head or in a standalone segment).

    If the job name cannot be identified, the head is the whole title, to avoid merging different jobs.
    """
    parsed_titles = materialize(_parse_titles(titles, glossary))
    head = coalesce("words", array_distinct(flatten("parts.words")))
    levels = concat(coalesce("levels", flatten("parts.levels")), "loose_levels")
    return parsed_titles.join(
        _select_best_parses(parsed_titles, glossary), list(_TITLE_HASH_COLUMNS), "left"
    ).select(
        *titles.columns,
        when(size("parts") > 0, head).alias("head"),
        initcap(get(array_intersect(lit(list(SENIORITY_LEVELS)), levels), 0)).alias(
            "level"
        ),
    )


def _canonical_job_names(titles_with_head: DataFrame) -> DataFrame:
    """Return ``word_set, job_name`` rows that map each head's word set to its canonical job name."""
    variant_counts = (
        titles_with_head.filter(isnotnull("head"))
        .groupBy("head")
        .agg(F.sum("postings").alias("uses"))
    )
    names = materialize(
        variant_counts.groupBy(_word_set_key("head").alias("word_set")).agg(
            max_by("head", struct("uses", "head")).alias("name"),
            F.sum("uses").alias("uses"),
        )
    )
    frequent_names = names.filter(col("uses") >= DOMINANCE_RATIO).toDF(
        "start", "short_name", "short_uses"
    )
    prefix_lengths = lit(
        frequent_names.agg(collect_set(size("short_name"))).first()[0]
    ).cast("array<int>")
    prefix_candidates = names.withColumn(
        "length",
        explode_outer(F.filter(prefix_lengths, lambda length: length < size("name"))),
    )
    dominant_prefix = max_by(
        "short_name",
        when(col("short_uses") >= DOMINANCE_RATIO * col("uses"), col("length")),
    )
    return (
        lookup(
            prefix_candidates.withColumn(
                "start", _word_set_key(F.slice("name", 1, col("length")))
            ),
            frequent_names,
            ["start"],
        )
        .groupBy("word_set", "name")
        .agg(
            initcap(array_join(coalesce(dominant_prefix, "name"), " ")).alias(
                "job_name"
            )
        )
        .drop("name")
    )


def canonicalize_titles(
    titles: DataFrame, glossary: Mapping[str, str] = GLOSSARY
) -> DataFrame:
    """Map ``job_title, postings`` rows to a ``canonical_key`` and ``canonical_title``.

    Ambiguities are resolved from the input titles, such as whether "Engineer, Warehouse" is an inverted name or a
    name and a team, and which side of "Acme: Nurse" is the job. Each group is named after the word order with the
    most postings. A title with no content words forms its own group.
    """
    titles_with_head = materialize(_with_head_and_level(titles, glossary))
    with_job_name = lookup(
        titles_with_head.withColumn("word_set", _word_set_key("head")),
        materialize(_canonical_job_names(titles_with_head)),
        ["word_set"],
    )
    canonical_title = when(isnull("job_name"), col("job_title")).otherwise(
        concat_ws(" ", "level", "job_name")
    )
    title_mapping = with_job_name.select(
        *titles.columns, canonical_title.alias("canonical_title"), "job_name", "level"
    )
    groups = title_mapping.groupBy("canonical_title").agg(
        count("*").alias("group_titles"), F.sum("postings").alias("group_postings")
    )
    return lookup(
        title_mapping,
        assign_surrogate_keys(groups, "canonical_key", ["canonical_title"]),
        ["canonical_title"],
    )


def title_canonical_forms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each distinct raw title to its canonical title, to reduce the cardinality of the title dimension."""
    titles = read_raw_postings(spark, source_dir).select(
        coalesce_unknown("job_title").alias("job_title")
    )
    title_mapping = canonicalize_titles(value_counts(titles, ["job_title"], "postings"))
    count_columns = ["postings", "group_titles", "group_postings"]
    return title_mapping.select(
        "job_title",
        "canonical_key",
        "canonical_title",
        "job_name",
        "level",
        *count_columns,
    )
