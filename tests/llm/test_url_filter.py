import pyarrow as pa
import pytest

from tests.comparing import in_order, collect_sorted_rows
from tests.llm.corpora import make_dataframe, with_clashing_columns
from wardhouse.llm.bloom_cascade import build_cascade
from wardhouse.llm.url_filter import ALLOW, BLOCK, classify_urls

RULES = {"net/": BLOCK, "bad.net/en/": ALLOW, "a.org/": ALLOW, "org/x/": BLOCK}
BLOCKLIST = ["bad.com", "bad.com", "bad.net", "good.com/leak", "", None]

# All URLs are synthetic. Each maps to its host, path, rule, blocklist entry and verdict.
EXPECTED_VERDICTS = {
    "https://WWW.Bad.com/A?b#c": ("www.bad.com", "/A", None, "bad.com", BLOCK),
    "ftp://me@bad.com.:21": ("me@bad.com.:21", "", None, "bad.com", BLOCK),
    "http://notbad.com/bad.com": ("notbad.com", "/bad.com", None, None, ALLOW),
    "http://good.com/leak?x": ("good.com", "/leak", None, "good.com/leak", BLOCK),
    "http://good.com/leaks": ("good.com", "/leaks", None, None, ALLOW),
    "http://good.com?to=http://bad.com/": ("good.com", "", None, None, ALLOW),
    "http://m.bad.net/en/1": ("m.bad.net", "/en/1", "bad.net/en/", "bad.net", ALLOW),
    "http://notbad.net/en/1": ("notbad.net", "/en/1", "net/", None, BLOCK),
    "http://plain.net": ("plain.net", "", None, None, ALLOW),
    "http://a.org/x/": ("a.org", "/x/", "org/x/", None, BLOCK),
    "http://É.cabinet/a\nb": ("É.cabinet", "/a\nb", None, None, ALLOW),
    f"://{'a.' * 20_000}bad.com": (
        f"{'a.' * 20_000}bad.com",
        "",
        None,
        "bad.com",
        BLOCK,
    ),
    "bad.com/no-scheme": ("", "", None, None, ALLOW),
    "": ("", "", None, None, ALLOW),
    None: ("", "", None, None, ALLOW),
}


def make_string_df(spark, values, column="url"):
    return make_dataframe(spark, ([value] for value in values), f"{column} string")


def test_rules_override_blocklist_and_plan_has_no_join(spark):
    pages = with_clashing_columns(make_string_df(spark, [*EXPECTED_VERDICTS] * 2))
    classified_df = classify_urls(pages, make_string_df(spark, BLOCKLIST), RULES)
    actual = collect_sorted_rows(
        classified_df, "url", "host", "path", "rule", "listed_as", "verdict", "Key"
    )
    assert actual == in_order(
        [(url, *rest, "Key") for url, rest in EXPECTED_VERDICTS.items()] * 2
    )
    assert "Join" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_bloom_cascade_is_compact_and_exact_on_its_universe(spark):
    universe = [f"site{i}.example" for i in range(60_000)]
    blocklist = {*universe[::20], *(f"absent{i}" for i in range(500))}
    cascade = build_cascade(
        make_string_df(spark, blocklist), make_string_df(spark, universe)
    )
    assert cascade.contains(pa.array(universe)).tolist() == [
        key in blocklist for key in universe
    ]
    assert cascade.levels[0].passes(pa.array(universe)).sum() > 3_000
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * len(blocklist)


def test_blocklist_exceeding_cascade_size_limit_gives_same_verdicts(spark):
    hosts = [f"site{i}.example" for i in range(400)]
    blocklist = {*hosts[::4], *(f"{host}/a" for host in hosts[::5])}
    urls = {f"http://{host}/a": (f"{host}/a", host) for host in hosts} | {None: ()}
    pages = with_clashing_columns(make_string_df(spark, urls))
    classified_df = classify_urls(
        pages, make_string_df(spark, blocklist), max_bytes=512
    )
    assert dict(collect_sorted_rows(classified_df, "url", "listed_as")) == {
        url: next(filter(blocklist.__contains__, keys), None)
        for url, keys in urls.items()
    }
    assert classified_df.inputFiles() and classified_df.count() == len(urls)


def test_handles_empty_input_or_blocklist(spark):
    assert classify_urls(
        make_string_df(spark, []), make_string_df(spark, BLOCKLIST), RULES
    ).isEmpty()
    classified_df = classify_urls(
        make_string_df(spark, EXPECTED_VERDICTS), make_string_df(spark, [])
    )
    assert set(collect_sorted_rows(classified_df, "verdict")) == {(ALLOW,)}


def test_rejects_too_small_max_bytes_and_malformed_rule(spark):
    pages = make_string_df(spark, EXPECTED_VERDICTS)
    blocklist = make_string_df(spark, BLOCKLIST)
    with pytest.raises(ValueError, match="more than 4 bytes"):
        classify_urls(pages, blocklist, max_bytes=4)
    with pytest.raises(ValueError, match="a rule"):
        classify_urls(pages, blocklist, {"net/": "deny"})
