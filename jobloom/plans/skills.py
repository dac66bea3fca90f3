"""Skill feature extraction for cleaned postings. Features are computed independently for each row.

A small vocabulary is inlined in the plan as literals. A large one stays in tables and is matched via ``phrase_search``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    getbit,
    inline,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from jobloom.functions.columns import (
    nested_literal,
    flag,
    string_array_literal,
    string_map_literal,
)
from jobloom.functions.skills import (
    ENGLISH_SKILL_KEYWORDS,
    Vocabulary,
    VocabularyTables,
    fold,
    is_token,
    extract_listed_skills,
    split_tags,
    find_terms,
    tokens,
)
from jobloom.operators.phrase_search import WORDS, with_phrase_matches, with_lookup_map
from jobloom.operators.tallies import row_count
from jobloom.schemas import FAMILY_FLAGS, FEATURE_COLUMNS, SKILL_FAMILIES
from jobloom.scratch import checkpoint
from jobloom.sources.rules import RuleBook

AnyVocabulary = Vocabulary | VocabularyTables

# Text columns searched for skills, in order.
SEARCHED_COLUMNS = ("tech_stack", "job_title", "job_description")

# Skill families per domain, in priority order. A posting gets the first domain in which it has a skill.
SKILL_DOMAINS = {
    "Data/AI": ("ai", "data"),
    "Cloud/DevOps": ("cloud", "devops"),
    "Mobile": ("mobile",),
    "Testing": ("testing",),
    "Frontend": ("frontend",),
    "Backend": ("backend",),
}
NO_DOMAIN = "General"

_RANKS = {"_language": "language_rank", "_framework": "framework_rank"}
_WORKING_COLUMNS = ("_terms", "_in_text", "_families", *_RANKS)


def _match_with_literals(
    postings: DataFrame, text: Column, vocabulary: Vocabulary
) -> DataFrame:
    skills = col("skills_extracted")
    mask_by_skill = nested_literal(
        vocabulary.family_bits(SKILL_FAMILIES), "map<string,int>"
    )

    def get_top_ranked_skill(rank_col: str) -> Column:
        return get(
            F.filter(
                string_array_literal(vocabulary.preferred(rank_col)),
                lambda skill: array_contains(skills, skill),
            ),
            0,
        )

    skills_longest_first = string_array_literal(
        sorted(vocabulary.skills, key=lambda skill: -len(skill))
    )
    family_mask = aggregate(
        skills, lit(0), lambda acc, skill: acc.bitwiseOR(mask_by_skill[skill])
    )
    return (
        postings.withColumn(
            "_terms",
            find_terms(fold(text), [*vocabulary.skills, *ENGLISH_SKILL_KEYWORDS]),
        )
        .withColumn("_in_text", array_intersect(skills_longest_first, "_terms"))
        .withColumn(
            "skills_extracted",
            array_union("_in_text", extract_listed_skills(text, vocabulary)),
        )
        .withColumns(
            {
                "_families": family_mask,
                **{
                    name: get_top_ranked_skill(rank_col)
                    for name, rank_col in _RANKS.items()
                },
            }
        )
    )


def _match_with_tables(
    postings: DataFrame, text: Column, vocabulary: VocabularyTables
) -> DataFrame:
    family_mask = sum(
        flag(array_contains("families", family)) * (1 << bit)
        for bit, family in enumerate(SKILL_FAMILIES)
    )
    terms = vocabulary.terms.select(
        "skill",
        struct("skill", family_mask.alias("bits"), *_RANKS.values()).alias("term"),
    )
    token_terms = terms.filter(is_token(col("skill")))
    unaliased_terms = token_terms.toDF("spelling", "term").join(
        vocabulary.aliases, "spelling", "left_anti"
    )
    spelling_lookup = unaliased_terms.union(
        vocabulary.aliases.join(token_terms, "skill").select("spelling", "term")
    )

    matches = postings.withColumns(
        {"_folded": fold(text), "_spellings": split_tags(text)}
    )
    matches = with_phrase_matches(
        matches, col("_folded"), terms.toDF("phrase", "term"), WORDS, "_named"
    )
    matches = with_lookup_map(matches, col("_spellings"), spelling_lookup, "_term_of")

    def with_sort_key(sort_key: Column, term: Column) -> Column:
        return when(sort_key.isNotNull(), struct(sort_key, term.alias("term")))

    def get_top_ranked_skill(rank_col: str) -> Column:
        return array_min(
            transform("_all", lambda term: with_sort_key(term[rank_col], term))
        )["term"]["skill"]

    text_terms = sort_array(
        transform(
            "_named.term", lambda term: with_sort_key(-length(term["skill"]), term)
        )
    )["term"]
    listed_terms = array_compact(
        transform("_spellings", lambda spelling: col("_term_of")[spelling])
    )
    output_columns = {
        "_terms": find_terms(col("_folded"), ENGLISH_SKILL_KEYWORDS),
        "_in_text": col("_named.phrase"),
        "skills_extracted": array_distinct("_all.skill"),
        "_families": aggregate(
            "_all.bits", lit(0), lambda acc, mask: acc.bitwiseOR(mask)
        ),
        **{name: get_top_ranked_skill(rank_col) for name, rank_col in _RANKS.items()},
    }
    matches = matches.withColumn("_all", concat(text_terms, listed_terms)).withColumns(
        output_columns
    )
    return matches.drop("_folded", "_spellings", "_named", "_term_of", "_all")


def _with_matches(postings: DataFrame, vocabulary: AnyVocabulary) -> DataFrame:
    """Add skills_extracted and the intermediate ``_WORKING_COLUMNS``.

    ``_terms`` holds terms matched in free text, including any ``ENGLISH_SKILL_KEYWORDS``, and ``_in_text`` the skills
    matched there. ``_families`` is a skill family bitmask. ``_language`` and ``_framework`` are the top-ranked matches.
    """
    text = concat_ws(
        ",", *(name for name in SEARCHED_COLUMNS if name in postings.columns)
    )
    match_skills = (
        _match_with_literals
        if isinstance(vocabulary, Vocabulary)
        else _match_with_tables
    )
    return match_skills(postings, text, vocabulary)


def with_skills(postings: DataFrame, vocabulary: AnyVocabulary) -> DataFrame:
    """Add skills_extracted: free-text matches, longest first, followed by skills matched only as list items."""
    return _with_matches(postings, vocabulary).drop(*_WORKING_COLUMNS)


def skill_matches(postings: DataFrame, vocabulary: AnyVocabulary) -> DataFrame:
    """Return one row per posting and skill, with job_id, skill, an in_text flag and a 1-based position."""
    matches = _with_matches(postings, vocabulary).select(
        "job_id", "skills_extracted", size("_in_text").alias("named")
    )
    return matches.select(
        "job_id", "named", posexplode("skills_extracted").alias("place", "skill")
    ).selectExpr("job_id", "skill", "place < named AS in_text", "place + 1 AS position")


def with_skill_features(postings: DataFrame, vocabulary: AnyVocabulary) -> DataFrame:
    """Append the ``FEATURE_COLUMNS`` to ``postings``, replacing any that already exist."""
    family_flags = {
        family: getbit("_families", lit(bit)).cast("int")
        for bit, family in enumerate(SKILL_FAMILIES)
    }
    domain_cases = (
        when(sum(map(family_flags.get, families)) > 0, domain)
        for domain, families in SKILL_DOMAINS.items()
    )
    features = {
        "skills_count": size("skills_extracted"),
        **dict(zip(FAMILY_FLAGS, family_flags.values())),
        "main_language": col("_language"),
        "main_framework": col("_framework"),
        "requires_english": flag(
            arrays_overlap("_terms", string_array_literal(ENGLISH_SKILL_KEYWORDS))
        ),
        "skill_domain": coalesce(*domain_cases, lit(NO_DOMAIN)),
    }
    return (
        _with_matches(postings.drop(*FEATURE_COLUMNS), vocabulary)
        .withColumns(features)
        .drop(*_WORKING_COLUMNS)
    )


def _with_tags(postings: DataFrame, vocabulary: AnyVocabulary) -> DataFrame:
    """Add ``tags``: the distinct tech_stack tokens, with aliases resolved."""
    raw_tags = col("tags")
    postings = postings.withColumn("tags", split_tags(coalesce("tech_stack", lit(""))))
    if isinstance(vocabulary, Vocabulary):
        aliases = string_map_literal(vocabulary.aliases)
    else:
        postings = with_lookup_map(postings, raw_tags, vocabulary.aliases, "_aliases")
        aliases = col("_aliases")
    return postings.withColumn("tags", array_distinct(tokens(raw_tags, aliases))).drop(
        "_aliases"
    )


def find_unknown_tokens(postings: DataFrame, vocabulary: AnyVocabulary) -> DataFrame:
    """Return out-of-vocabulary tech stack tags with their posting and distinct company counts."""
    token_counts = (
        _with_tags(postings.select("company_name", "tech_stack"), vocabulary)
        .select("company_name", explode("tags").alias("token"))
        .groupBy("token")
        .agg(
            count("*").alias("postings"),
            count_distinct("company_name").alias("companies"),
        )
    )
    matches = _with_matches(
        token_counts.withColumn("tech_stack", col("token")), vocabulary
    )
    unknown_tokens = matches.filter(~array_contains("_in_text", col("token")))
    return unknown_tokens.select(
        *token_counts.columns, (size("_in_text") > 0).alias("holds_known_skill")
    )


def tag_mentions(postings: DataFrame, rules: RuleBook) -> DataFrame:
    """Count postings per tech stack ``tag``, and flag tags in the vocabulary with ``is_known``.

    ``tagged`` counts postings with the tag, ``mentioned`` those with a whole-word match in the title or description,
    and ``mentioned_only`` those with a match but no tag. The tags form the search dictionary, so it grows with the input.
    """
    tagged_postings = _with_tags(postings.select(*SEARCHED_COLUMNS), rules.vocabulary)
    tag_counts = checkpoint(
        tagged_postings.select(explode("tags").alias("tag"))
        .groupBy("tag")
        .agg(count("*").alias("tagged"))
    )
    # Tags never contain "|", so a match cannot span the title and the description.
    texts = tagged_postings.select(
        "tags", concat_ws("|", *map(fold, map(col, SEARCHED_COLUMNS[1:]))).alias("text")
    )
    matches = with_phrase_matches(
        texts,
        col("text"),
        tag_counts.select(col("tag").alias("phrase")),
        WORDS,
        "found",
    )
    mention_counts = (
        matches.select(
            inline(
                transform(
                    "found.phrase", lambda tag: struct(tag, array_contains("tags", tag))
                )
            )
        )
        .toDF("tag", "has_tag")
        .groupBy("tag")
        .agg(
            count("*").alias("mentioned"),
            count_if(~col("has_tag")).alias("mentioned_only"),
        )
    )
    known_skills = rules.table("skill_terms").select(
        col("skill").alias("tag"), lit(True).alias("is_known")
    )
    tag_stats = (
        tag_counts.join(known_skills, "tag", "left")
        .join(mention_counts, "tag", "left")
        .fillna(0)
        .fillna(False)
    )
    return tag_stats.select("tag", "is_known", "tagged", "mentioned", "mentioned_only")


def compute_skill_coverage(postings: DataFrame, rules: RuleBook) -> DataFrame:
    """Return every skill in ``rules`` with its families, ranks, aliases, posting count and share of postings.

    ``listed_only`` counts postings that match the skill only by alias or as a list item, not in free text.
    """
    skill_counts = (
        skill_matches(postings, rules.vocabulary)
        .groupBy("skill")
        .agg(
            count("*").alias("postings"), count_if(~col("in_text")).alias("listed_only")
        )
    )
    aliases = (
        rules.table("skill_aliases")
        .groupBy("skill")
        .agg(collect_list("spelling").alias("aliases"))
    )
    coverage = (
        rules.table("skill_terms")
        .join(aliases, "skill", "left")
        .join(skill_counts, "skill", "left")
    )
    return coverage.fillna(0, ["postings", "listed_only"]).withColumns(
        {
            "aliases": sort_array(coalesce("aliases", array())),
            "share": try_divide("postings", row_count(postings)),
        }
    )


def build_dummy_features(postings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build binary features: a multi-hot skill_vector, plus flags for three top skills, remote work and two cities."""

    def has_skill(skill: Column | str) -> Column:
        return flag(array_contains("skills_extracted", skill))

    return with_skills(postings, vocabulary).select(
        "job_id",
        transform(
            string_array_literal(vocabulary.skills), lambda skill: has_skill(skill)
        ).alias("skill_vector"),
        has_skill("python").alias("skill_python"),
        has_skill("java").alias("skill_java"),
        has_skill("react").alias("skill_reactjs"),
        flag(col("remote_option") == "remote").alias("is_remote"),
        flag(col("location") == "Ho Chi Minh").alias("is_hcm"),
        flag(col("location") == "Ha Noi").alias("is_hanoi"),
    )
