"""Allow or block URLs by rule, falling back to a tree of path templates learned per host.

The implementation uses only DataFrame functions. The tree is built level by level from counts per path shape, so a
skewed host with a third of all pages is never processed by a single task.
"""

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.frames import left_join_as_struct, stored
from playmart.operators.joins import join_summary
from playmart.scratch import discarding_scratch

# Terms that indicate gambling, pharmacy spam, adult and tracking sites when they appear as whole words in a URL.
SUSPECT_TERMS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)
_LONG_ID_PATTERN = r"(?<![\w-])(?=[a-fA-F-]*+\d)[0-9a-fA-F-]{16,}+(?!\w)"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1|\z)[^>]*+>?|<[^>]*+>?"
_NON_PROSE_PATTERN = r"[^\p{L}\p{M}\p{N}\s.,]++"
_COUNT_COLUMNS = ("urls", "labelled", "bad")
_NODE_KEYS = ["host", "template"]


def extract_host(url: Column) -> Column:
    """Return the text from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased, or empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``, or an empty string if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def is_suspect(address: Column, terms: Sequence[str] = SUSPECT_TERMS) -> Column:
    """Return whether ``address`` (host and path) contains any of ``terms`` as a whole word."""
    return F.arrays_overlap(
        F.split(F.lower(address), "[^a-z]+"), F.lit(list(terms)).cast("array<string>")
    )


def label_pages_by_content(
    pages: DataFrame, min_prose_ratio: float = 0.75
) -> DataFrame:
    """Derive heuristic labels (``url``, ``bad``) of both classes for an unlabelled crawl from its page content.

    A page is bad if its address is suspect, or if letters, digits, whitespace, full stops and commas make up less
    than ``min_prose_ratio`` of its visible characters. Any other page with text is good.
    """
    visible_text = pages.select(
        "url", F.regexp_replace("html", _MARKUP_PATTERN, "").alias("text")
    )
    prose_ratio = F.try_divide(
        F.length(F.regexp_replace("text", _NON_PROSE_PATTERN, "")), F.length("text")
    )
    address = F.concat(extract_host(F.col("url")), extract_path(F.col("url")))
    return visible_text.select(
        "url", (is_suspect(address) | (prose_ratio < min_prose_ratio)).alias("bad")
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    labels: DataFrame | None = None,
    suspect_terms: Sequence[str] = SUSPECT_TERMS,
    min_purity: float = 0.7,
    **tree_params,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` columns to each page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and all subdomains
    by path prefix. The longest match wins, and block wins ties. A URL with no matching rule is blocked if the
    ``purity`` of its template, the smoothed fraction of its labelled URLs that are bad, is at least
    ``min_purity``. ``tree_params`` are passed to :func:`build_template_tree`.

    Each distinct host and path takes its label from ``labels`` (``url``, ``bad``), where bad wins conflicts, or else
    from its rule's verdict. On a host without ``labels``, the remaining URLs are labelled bad if they contain one of
    the ``suspect_terms`` and good otherwise, so a few suspect URLs cannot block a large clean template.

    A null URL or one without ``://`` has an empty host and path, and is allowed unless labelled otherwise.
    URLs are not truncated, and duplicates count once. Rules and labels containing nulls are ignored. Empty input
    gives empty output, and existing columns with the same names as the new ones are replaced.
    """
    join_keys = [extract_host(F.col("url")), extract_path(F.col("url"))]
    with discarding_scratch():
        urls = stored(pages.select(*join_keys).toDF("host", "path").distinct())
        examples = urls.join(
            _match_longest_rules(urls, rules), ["host", "path"], "left"
        )
        rule_label = F.col("ruling") == "block"
        term_label = is_suspect(F.concat("host", "path"), suspect_terms)
        label = F.coalesce(rule_label, term_label)
        if labels is not None:
            url_labels = labels.filter("url IS NOT NULL").select(
                *join_keys, F.col("bad").cast("boolean")
            )
            url_labels = (
                url_labels.toDF("host", "path", "given")
                .groupBy("host", "path")
                .agg(F.bool_or("given").alias("given"))
            )
            url_labels = stored(url_labels).filter("given IS NOT NULL")
            labelled_hosts = url_labels.groupBy("host").agg(
                F.count("*").alias("host_labels")
            )
            examples = join_summary(
                examples.join(url_labels, ["host", "path"], "full"),
                labelled_hosts,
                ["host"],
                "left",
            )
            label = F.coalesce(
                "given", rule_label, F.when(F.isnull("host_labels"), term_label)
            )
        examples = examples.select("host", "path", "rule", "ruling", label.alias("bad"))
        classified = build_template_tree(stored(examples), **tree_params)
        template_verdict = F.when(F.col("purity") >= min_purity, "block").otherwise(
            "allow"
        )
        classified = classified.withColumn(
            "verdict", F.coalesce("ruling", template_verdict)
        )
        classified = stored(
            classified.select("host", "path", "rule", "template", "purity", "verdict"),
            keep=True,
        )
    joined, struct_col = left_join_as_struct(pages, join_keys, classified)
    return joined.withColumns(
        {name: F.col(struct_col)[name] for name in classified.columns}
    ).drop(struct_col)


def build_template_tree(
    urls: DataFrame,
    min_support: int = 3,
    max_z: float = 2.0,
    prior: float = 0.1,
    strength: float = 2.0,
) -> DataFrame:
    """Add the ``template`` and its ``purity`` to rows of ``host``, ``path`` and ``bad`` (null if unlabelled).

    Numbers and long hexadecimal ids in a segment are normalized to ``{n}`` and ``{id}``. Wherever paths branch, segments
    with fewer than ``min_support`` URLs become ``*``. Labelled siblings whose bad URL rate is within ``max_z``
    standard errors of their parent's, and on the same side of 0.5, are merged into ``~`` along with their
    subtrees. A node stops splitting when fewer than ``min_support`` URLs continue below it, and each of their
    remaining segments becomes ``*``. Purity is smoothed towards ``prior`` with a pseudo-count of ``strength``, so a
    few labels cannot block a template.
    """
    segments = F.split(
        F.regexp_replace(
            F.regexp_replace("path", _LONG_ID_PATTERN, "{id}"), r"\d+", "{n}"
        ),
        "/",
    )
    urls_with_shape = urls.withColumn(
        "shape", _drop_leading_segments(segments, F.lit(1))
    )
    counts = [F.count("*"), F.count("bad"), F.count_if("bad")]
    shapes = urls_with_shape.groupBy("host", "shape").agg(
        *[count.alias(name) for count, name in zip(counts, _COUNT_COLUMNS)]
    )
    levels = [
        stored(shapes.withColumns({"template": F.lit(""), "rest": F.col("shape")}))
    ]
    while not (frontier := levels[-1].filter(F.size("rest") > 0)).isEmpty():
        levels.append(
            stored(
                _extend_by_branch(
                    stored(_extend_common_prefix(frontier, min_support)),
                    min_support,
                    max_z,
                )
            )
        )
    shapes = reduce(DataFrame.unionByName, levels).filter(F.size("rest") == 0)
    purity = (F.sum("bad") + prior * strength) / (F.sum("labelled") + strength)
    templates = shapes.groupBy(*_NODE_KEYS).agg(purity.alias("purity"))
    leaves = join_summary(shapes.select(*_NODE_KEYS, "shape"), templates, _NODE_KEYS)
    return urls_with_shape.join(stored(leaves), ["host", "shape"]).drop("shape")


def _extend_common_prefix(shapes: DataFrame, min_support: int) -> DataFrame:
    """Extend each template by the longest common prefix of the paths below its node.

    Comparing the lexicographic minimum and maximum paths finds the first branch point, provided that the end of a
    path sorts after any segment when taking the minimum.
    """
    sort_key = F.array_append(
        F.transform("rest", lambda segment: F.concat(F.lit("0"), segment)), "1"
    )
    nodes = shapes.groupBy(*_NODE_KEYS).agg(
        (F.sum("urls") >= min_support).alias("supported"),
        F.min(sort_key).alias("least"),
        F.max("rest").alias("greatest"),
    )
    matches = F.zip_with(
        "least",
        "greatest",
        lambda low, high: low.eqNullSafe(F.concat(F.lit("0"), high)),
    )
    nodes = nodes.select(
        *_NODE_KEYS,
        "supported",
        (F.array_position(matches, False) - 1).cast("int").alias("shared"),
    )
    prefix = F.when(F.col("supported"), F.slice("rest", 1, F.col("shared")))
    prefix = prefix.otherwise(F.array_repeat(F.lit("*"), F.size("rest")))
    updates = {
        "template": F.concat_ws("/", "template", prefix),
        "rest": _drop_leading_segments(F.col("rest"), F.size(prefix)),
    }
    return (
        join_summary(shapes, nodes, _NODE_KEYS)
        .withColumns(updates)
        .select(*shapes.columns)
    )


def _extend_by_branch(shapes: DataFrame, min_support: int, max_z: float) -> DataFrame:
    """Extend each shape's template by the branch for its next segment. Shapes with no segments left are unchanged."""
    pending = shapes.filter(F.size("rest") > 0).withColumn("segment", F.col("rest")[0])
    children = pending.groupBy(*_NODE_KEYS, "segment").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    parents = children.groupBy(*_NODE_KEYS).agg(
        F.try_divide(F.sum("bad"), F.sum("labelled")).alias("parent_rate"),
        F.count_if(F.col("labelled") >= min_support).alias("rivals"),
    )
    rate = F.try_divide("bad", "labelled")
    parent_rate = F.col("parent_rate")
    within_max_z = F.pow(rate - parent_rate, 2) * F.col(
        "labelled"
    ) <= max_z**2 * parent_rate * (1 - parent_rate)
    can_merge = (
        (F.col("labelled") >= min_support)
        & (F.col("rivals") > 1)
        & within_max_z
        & ((rate > 0.5) == (parent_rate > 0.5))
    )
    branch = (
        F.when(F.col("urls") < min_support, "*")
        .when(can_merge, "~")
        .otherwise(F.col("segment"))
    )
    branches = join_summary(children, parents, _NODE_KEYS).select(
        *_NODE_KEYS, "segment", branch.alias("branch")
    )
    updates = {
        "template": F.concat_ws("/", "template", "branch"),
        "rest": _drop_leading_segments(F.col("rest"), F.lit(1)),
    }
    extended = (
        pending.join(branches, [*_NODE_KEYS, "segment"])
        .withColumns(updates)
        .select(*shapes.columns)
    )
    return extended.union(shapes.filter(F.size("rest") == 0))


def _drop_leading_segments(segments: Column, count: Column) -> Column:
    return F.slice(segments, count + 1, F.size(segments))


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its verdict (``ruling``) for each host and path with a match."""
    suffix_lengths = F.sequence(F.lit(1), F.size(F.split("host", r"\.")))
    domains = F.transform(
        suffix_lengths,
        lambda count: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -count
        ),
    )
    valid_rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.translate("host", string.ascii_uppercase, string.ascii_lowercase).alias(
            "domain"
        ),
        F.col("path").alias("prefix"),
        "verdict",
    )
    matches = (
        urls.withColumn("domain", F.explode(domains))
        .join(valid_rules, "domain")
        .filter(F.startswith("path", "prefix"))
    )
    rule = F.concat("domain", "prefix")
    best_match = F.max(
        F.struct(F.length(rule), F.col("verdict").alias("ruling"), rule.alias("rule"))
    ).alias("best")
    return (
        matches.groupBy("host", "path")
        .agg(best_match)
        .select("host", "path", "best.rule", "best.ruling")
    )
