"""Tests for main-text extraction and URL filtering, using synthetic pages and URLs."""

import html
import random
import re
from collections import defaultdict
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import plans
from playmart.llm.html_lines import Line
from playmart.llm.html_text import extract_main_text, select_main_lines
from playmart.llm.url_filter import SUSPECT_TERMS, filter_urls
from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
ASIDE = generate_text(3, 12)
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{number}">Section number {number}</a></li>' for number in range(12)
)
BODY_HTML = (
    f"<h1>Tea &amp; cake</h1><p>{FIRST}</p><p>Yes.<p>\n {SECOND}  <i>caf&#233;</i>s</p>"
)
ARTICLE_TEXT = f"Tea & cake\n{FIRST}\nYes.\n{SECOND} cafés"
PAGE_CASES = {
    f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><div>{ASIDE}</div><article>{BODY_HTML}<div class='ad'>{ASIDE}</div>"
    f"<form><label>Mail</label></form><p>End.</article><div id=comments><article>{FIRST}</article></div>": ARTICLE_TEXT
    + "\nEnd.",
    f"<div><ul>{NAV_LINKS_HTML}</ul></div><div><div>{ASIDE}</div></div><div><div>{BODY_HTML}</div></div><div><div>{ASIDE}": ARTICLE_TEXT,
    f'<body class="has-sidebar"><div class="cookieNotice">{FIRST}</div><div title="a>b">{BODY_HTML}</div>'
    f'<div class="user-comments"><p>{FIRST}</p></div><footer>{SECOND}</footer>': ARTICLE_TEXT,
    f'<title>x</title><script>a="<p>"</script><style>p{{}}</style><!-- <p>no --><form><article>{BODY_HTML}': ARTICLE_TEXT,
    f"<nav>{NAV_LINKS_HTML}</nav><footer>{FIRST}</footer>": "",
    "<p>1 < 2<br>and 3 > 2</p><script>never closed": "1 < 2\nand 3 > 2",
    f"<div>{generate_text(4, 200)}</div><article>Read next</article>": generate_text(
        4, 200
    ),
    f"<div><p>{generate_text(4, 400)}</p></div><div><p>{SECOND}</p></div>": f"{generate_text(4, 400)}\n{SECOND}",
    f"<div>{BODY_HTML}<section><h2>Thanks</h2></section></div>": f"{ARTICLE_TEXT}\nThanks",
    f'<div>{BODY_HTML}<section id="side-effects"><h2 id="social-history">Then</h2><pre>x <span class="comment"># y</span>'
    '</pre></section><div class="share-this">Tell <a href="/">a friend</a> today</div>': f"{ARTICLE_TEXT}\nThen\nx # y",
    f"<div><div><h1>Title</h1></div><div><div>{FIRST}</div><div>Yes.</div></div></div><div>{ASIDE}</div>": (
        f"Title\n{FIRST}\nYes."
    ),
    '<p>a<svg/> b</p><p title="a hidden = b">c</p><p hidden>d</p><p style="Display : none">e</p>': "a b\nc",
    f'<div class="ad">{FIRST}</div><article><h1></h1></article>': "",
    "<div>" * 20_000 + "deep": "deep",
    "<p>" + "word " * 200_000: " ".join(["word"] * 200_000),
    "": "",
    None: "",
}


def test_extracts_full_article_and_removes_boilerplate(spark):
    pages_df = spark.createDataFrame(
        list(enumerate(PAGE_CASES)), "page_id long, html string"
    )
    actual = collect_by_id(
        extract_main_text(with_conflicting_columns(pages_df, "text")), "page_id"
    )
    assert [
        (actual[page_id].text, actual[page_id].n_chars)
        for page_id in range(len(PAGE_CASES))
    ] == [(text, len(text)) for text in PAGE_CASES.values()]
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extraction_plan_returns_article_text_for_every_sample_page(spark, data_root):
    actual = collect_by_id(
        plans.extract_articles(spark, str(data_root / "sf0.01")), "page_id"
    )
    for page in read_sample_rows(data_root, "pages"):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = [
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h1|br)>", article)
        ]
        blocks = [" ".join(html.unescape(block).split()) for block in blocks]
        assert actual[page["page_id"]].text == "\n".join(filter(None, blocks))


def test_extraction_is_mostly_unchanged_without_semantic_tags(spark, data_root):
    pages_df = plans.read_table(spark, str(data_root / "sf0.01"), "pages")
    plain_divs_expr = (
        "regexp_replace(html, '<(/?)(nav|article|footer|div)[^>]*>', '<$1div>') AS html"
    )
    comparison_df = extract_main_text(
        extract_main_text(pages_df).selectExpr(plain_divs_expr, "text AS marked")
    )
    assert comparison_df.filter("text = marked").count() > 0.9 * pages_df.count()


def test_extraction_applies_density_threshold_to_rows_with_null_or_duplicate_ids(spark):
    page = f"<div>{ASIDE}</div><article>{BODY_HTML}</article>"
    pages_df = spark.createDataFrame(
        [(None, page), (1, page), (1, page)], "page_id long, html string"
    )
    for threshold, text in (
        (len(ASIDE), f"{ASIDE}\n{ARTICLE_TEXT}"),
        (len(ASIDE) + 1, ARTICLE_TEXT),
    ):
        assert [
            row.text for row in extract_main_text(pages_df, surge=threshold).collect()
        ] == [text] * 3


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 4, 9])), st.integers(1, 4), st.integers(1, 20)
)
def test_selected_lines_match_reference_line_block_algorithm(
    lengths, block_lines, density_threshold
):
    regions = [[]]
    for is_text, run in groupby(lengths, bool):
        run = list(run)
        regions[-1] += run
        regions += [[]] * (not is_text and len(run) >= block_lines)
    peaks = [
        max(sum(region[i : i + block_lines]) for i in range(len(region) + 1))
        for region in regions
    ]
    cutoff = min(density_threshold, max(peaks))
    selected = [
        region
        for i, region in enumerate(regions)
        if min(max(peaks[: i + 1]), max(peaks[i:])) >= cutoff
    ]
    expected = ["x" * length for region in selected for length in region if length]
    assert (
        select_main_lines(
            [Line("x" * length) for length in lengths], block_lines, density_threshold
        )
        == expected
    )


def reference_path_templates(labels):
    """Return the template and purity of each path on one host, building the tree one segment at a time.

    `labels` maps each path to its label, or to None if it is unlabelled.
    """
    leaves = defaultdict(list)

    def get_labels(paths):
        return [labels[path] for path in paths if labels[path] is not None]

    stack = [
        (
            "",
            {path: re.sub(r"\d+", "{n}", path).split("/")[1:] for path in labels},
            True,
        )
    ]
    while stack:
        template, suffixes, has_siblings = stack.pop()
        leaves[template] += [path for path, suffix in suffixes.items() if not suffix]
        children = defaultdict(dict)
        for path, suffix in suffixes.items():
            if suffix:
                children[suffix[0]][path] = suffix[1:]
        child_paths = [path for paths in children.values() for path in paths]
        if len(child_paths) < (3 if has_siblings else 1):
            for path in child_paths:
                leaves[template + "/*" * len(suffixes[path])].append(path)
            continue
        branches, n_supported = defaultdict(dict), sum(
            len(get_labels(paths)) >= 3 for paths in children.values()
        )
        for segment, paths in children.items():
            if len(get_labels(paths)) >= 3 and n_supported > 1:
                rate, base_rate = (
                    sum(get_labels(group)) / len(get_labels(group))
                    for group in (paths, child_paths)
                )
                is_similar = (rate - base_rate) ** 2 * len(
                    get_labels(paths)
                ) <= 4 * base_rate * (1 - base_rate)
                segment = (
                    "~" if is_similar and (rate > 0.5) == (base_rate > 0.5) else segment
                )
            branches["*" if len(paths) < 3 and len(children) > 1 else segment] |= paths
        stack += [
            (f"{template}/{branch}", paths, len(children) > 1)
            for branch, paths in branches.items()
        ]
    purities = {
        template: (sum(get_labels(paths)) + 0.2) / (len(get_labels(paths)) + 2)
        for template, paths in leaves.items()
    }
    return {
        path: (template, purities[template])
        for template, paths in leaves.items()
        for path in paths
    }


def classify_urls(spark, urls, rules=plans.URL_RULES, labels=None):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string"), "host", "shape"
    )
    labels = labels and spark.createDataFrame(
        list(labels.items()), "url string, bad boolean"
    )
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    rows = filter_urls(pages_df, rules, labels).collect()
    assert len(rows) == len(urls)
    return {row.url: row for row in rows}


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTP://WWW.Example.NET/en/1?x=://y#z": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://Ä.example.com/de/#": (
            "Ä.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://internet/\n": ("internet", "/\n", None, "allow"),
        "http://a.bc/defg": ("a.bc", "/defg", "bc/def", "block"),
        "example.net/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    tied_rules = [("a.bc", "/d", "allow"), ("bc", "/def", "block")]
    actual = classify_urls(
        spark,
        [*expected, *expected],
        [*plans.URL_RULES, *tied_rules, (None, "/", "block")],
    )
    assert {
        url: (row.host, row.path, row.rule, row.verdict) for url, row in actual.items()
    } == expected
    assert classify_urls(spark, []) == {}


def test_templates_propagate_labels_to_unseen_urls_on_same_host_only(spark):
    site = "https://shop.example"
    labels = {
        f"{site}/{section}/{n}": section == "out"
        for section in ("out", "news", "blog", "help")
        for n in range(20)
    }
    labels |= {
        f"https://forum.example/{section}/{n}": n == 0
        for section in ("a", "b")
        for n in range(20)
    }
    labels |= {f"{site}/tag/{word}/feed": True for word in "abcdefghijkl"} | {
        "https://new.example/x/1": True
    }
    unseen = {
        f"{site}/out/777": ("/out/{n}", "block"),
        f"{site}/tag/never-seen/feed": ("/tag/*/feed", "block"),
        "https://forum.example/a/777": ("/~/{n}", "allow"),
        "https://new.example/x/2": ("/*/*", "allow"),
        "https://other.example/out/777": ("/*/*", "allow"),
    }
    suspect_urls = [f"https://big-casino.example/en/{n}" for n in range(9)]
    actual = classify_urls(
        spark, [*unseen, *suspect_urls, f"{site}/news/777"], [], labels
    )
    assert {
        url: (actual[url].template, actual[url].verdict) for url in unseen
    } == unseen
    assert (
        actual[f"{site}/news/777"].verdict,
        {actual[url].verdict for url in suspect_urls},
    ) == ("allow", {"block"})


def test_template_tree_matches_reference_at_any_depth(spark):
    rng = random.Random(1)
    paths = [
        "/" + "/".join(rng.choices("abcde", [9, 6, 3, 1, 1], k=rng.randrange(4)))
        for _ in range(300)
    ]
    labels_by_host = {
        "mixed": {
            path: rng.choice([None, "/b" in path, "/b" in path, True]) for path in paths
        },
        "deep": {
            f"/a/b/c/d/{kind}/{n}": kind == "bad"
            for kind, count in (("bad", 40), ("good", 10))
            for n in range(count)
        }
        | {"/a/b/c/d/good/777": None, "/a/b/c/d/bad/777": None},
        "trap": {
            "/loop" * depth + suffix: True
            for depth in (1, 2, 5000)
            for suffix in ("", "/loop/loop")
        },
    }
    labels = {
        f"http://{host}{path}": is_bad
        for host, path_labels in labels_by_host.items()
        for path, is_bad in path_labels.items()
    }
    words = [
        *SUSPECT_TERMS[:4],
        *[first + second for first in "abcdefgh" for second in "xyz"],
    ]
    unlabelled = [f"http://news/tag/{word}" for word in words]
    actual = classify_urls(spark, [*labels, *unlabelled], [], labels)
    for host, path_labels in labels_by_host.items():
        rows = [actual[f"http://{host}{path}"] for path in path_labels]
        assert {
            row.path: (row.template, row.purity) for row in rows
        } == reference_path_templates(path_labels)
    assert [
        actual[f"http://deep/a/b/c/d/{kind}/777"].verdict for kind in ("good", "bad")
    ] == ["allow", "block"]
    assert {(actual[url].template, actual[url].verdict) for url in unlabelled} == {
        ("/tag/*", "allow")
    }


def test_url_plan_matches_reference_without_python_udfs(spark, data_root):
    verdicts_df = plans.classify_page_urls(spark, str(data_root / "sf0.1"))
    assert not re.search(
        "Python|Arrow|RDD", verdicts_df._jdf.queryExecution().executedPlan().toString()
    )
    actual = collect_by_id(verdicts_df, "page_id")
    url_parts = {}
    labels = defaultdict(dict)
    for page in read_sample_rows(data_root, "pages", "sf0.1"):
        host, path = url_parts[page["page_id"]] = re.search(
            "://([^/?#]*)([^?#]*)", page["url"]
        ).groups()
        text = re.sub("<(script|style)>.*?</\\1>|<[^>]*>", "", page["html"])
        is_junk = sum(
            char.isalnum() or char in " \t\n\r.," for char in text
        ) < 0.75 * len(text)
        is_suspect = not {*re.split("[^a-z]+", host + path)}.isdisjoint(SUSPECT_TERMS)
        labels[host][path] = labels[host].get(path) or is_junk or is_suspect
    trees = {
        host: reference_path_templates(path_labels)
        for host, path_labels in labels.items()
    }
    for page_id, (host, path) in url_parts.items():
        template, purity = trees[host][path]
        matching_rules = [
            (len(domain + prefix), domain + prefix, verdict)
            for domain, prefix, verdict in plans.URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, rule, verdict = max(
            matching_rules, default=(0, None, "block" if purity >= 0.7 else "allow")
        )
        assert tuple(actual[page_id]) == (
            page_id,
            host,
            path,
            rule,
            verdict,
            template,
            pytest.approx(purity),
        )
