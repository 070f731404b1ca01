from pyspark.sql import functions as F

from millrace.llm.queries import CRAWL_RULES
from millrace.llm.url_rules import RULES_SCHEMA
from millrace.llm.url_templates import TemplateSettings, classify_urls, label_by_content
from tests.support import assert_rows_equal

PAGES_SCHEMA = "page_id bigint, url string, bad boolean"


def test_applies_longest_matching_rule_and_handles_edge_case_urls(frame):
    long_path = "/en/" + "a/" * 20_000
    expected = {
        "http://WWW.Example.com/en/A?x=/": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "https://m.example.com/en/#/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "https://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "https://example.com?to=http://b.net/es/": ("example.com", "", None, "allow"),
        "ftp://É.net/es/\n": ("É.net", "/es/\n", "net/es/", "block"),
        "x://net/fr/": ("net", "/fr/", "net/fr/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        f"http://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [*enumerate(expected), (0, next(iter(expected))), (None, None)]
    conflicting_columns = dict.fromkeys(
        ["id", "host", "path", "rule", "verdict", "template", "pages"], F.lit(0)
    )
    pages_df = frame(PAGES_SCHEMA, *[(*page, None) for page in pages]).withColumns(
        conflicting_columns
    )
    classified = classify_urls(
        pages_df,
        frame(RULES_SCHEMA, *CRAWL_RULES),
        settings=TemplateSettings(max_depth=1),
    )
    assert_rows_equal(
        classified.drop("template", "purity"),
        [(page_id, *expected[url]) for page_id, url in pages],
    )


def test_merges_similar_branches_and_blocks_only_high_purity_templates(
    frame, many_tasks
):
    pages = [
        (f"a.org/{section}/{n}", False)
        for section in ("news", "blog")
        for n in range(40)
    ]
    pages += [(f"a.org/promo/offer-{n}.html", n > 0) for n in range(30)] + [
        ("a.org/promo/offer-777.html", None)
    ]
    pages += [(f"a.org/unseen/{n:016x}", None) for n in range(250, 254)]
    pages += [("a.org/about", True), ("a.org/help/", None)]
    pages += [
        (f"b.org/{section}/{n}", True) for section in "wxyz" for n in range(3)
    ] + [("c.org/promo/1", True)]
    pages_df = frame(
        PAGES_SCHEMA,
        *[(page_id, f"http://{url}", bad) for page_id, (url, bad) in enumerate(pages)],
    )
    classified = classify_urls(
        pages_df, frame(RULES_SCHEMA, ("allow", "B.org", "/w/"), (None, "org", None))
    )
    expected = [
        ("a.org", "/*/{n}", "allow", 80),
        ("a.org", "/promo/offer-{n}.html", "block", 31),
        ("a.org", "/unseen/{id}", "allow", 4),
        ("a.org", "/{rare}", "allow", 2),
        ("b.org", "/*/{n}", "block", 9),
        ("b.org", "/*/{n}", "allow", 3),
        ("c.org", "/{rare}/{rare}", "allow", 1),
    ]
    assert_rows_equal(
        classified.groupBy("host", "template", "verdict").count(), expected
    )


def test_content_labels_use_only_visible_text(frame):
    # Synthetic test pages.
    labels = {
        "<script>casino</script><!-- pills --><p class='poker'>Plain words about alphabets</p>": False,
        "<p>Visit our Casino today</p>": True,
        "<p>a | b | c</p>": True,
        "<style>p{}": None,
        None: None,
    }
    assert_rows_equal(
        label_by_content(frame("html string", *[(html,) for html in labels])),
        list(labels.items()),
    )


def test_empty_input_returns_no_verdicts(frame):
    assert_rows_equal(classify_urls(frame(PAGES_SCHEMA), frame(RULES_SCHEMA)), [])
