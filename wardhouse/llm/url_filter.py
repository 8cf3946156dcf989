"""Allow or block pages by URL, using a few hand-written rules and a large blocklist.

The blocklist is compiled into a Bloom filter cascade over all lookup keys in the corpus's URLs. It
is small enough to broadcast and exact for those keys, so pages are classified without a join.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.bloom_cascade import MAX_BYTES, with_listed_keys
from wardhouse.llm.frames import text_or_empty

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# The maximum number of labels in a DNS name.
_MAX_HOST_LABELS = 127


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Mapping[str, str] | None = None,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, matching ``rule``, ``listed_as`` and ``verdict``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path runs from there to a ``?`` or ``#``.

    ``rules`` maps strings such as ``example.org/news/`` to ``allow`` or ``block``. A rule matches
    its host and all subdomains when its path is a prefix of the URL's path. The longest matching
    rule wins, and ``block`` wins ties.

    If no rule matches, a page is blocked when ``blocklist``, a table of one string column, contains
    its domain, a parent domain, or its domain and full path. Listed domains must be lowercase, and
    matching ignores the host's user info, port and trailing dot. ``listed_as`` is the most specific
    matching entry. The blocklist can be any size: ``max_bytes`` only limits how much of it is
    applied per pass.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Null and
    duplicate entries are ignored, and duplicate pages each get a verdict. All other columns pass
    through.
    """
    rules = rules or {}
    if not all(
        "/" in rule and verdict in (ALLOW, BLOCK) for rule, verdict in rules.items()
    ):
        raise ValueError(f"a rule is a host and a path, and maps to {ALLOW} or {BLOCK}")
    url = text_or_empty("url")
    host = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    parsed = pages.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    with_matches = with_listed_keys(
        parsed, _lookup_keys(), blocklist, "listed_as", max_bytes
    )
    block_rules = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    is_blocked = F.when(F.isnull("rule"), F.isnotnull("listed_as")).otherwise(
        F.col("rule").isin(block_rules)
    )
    return with_matches.withColumns(
        {"rule": _best_matching_rule(rules), "listed_as": F.get("listed_as", 0)}
    ).withColumn("verdict", F.when(is_blocked, BLOCK).otherwise(ALLOW))


def _lookup_keys() -> Column:
    """Return a page's blocklist lookup keys, most specific first."""
    domain = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:\d*)?\z", "")
    num_labels = F.least(F.size(F.split(domain, r"\.")), F.lit(_MAX_HOST_LABELS))
    domains = F.transform(
        F.sequence(num_labels, F.lit(1)),
        lambda count: F.call_function("substring_index", domain, F.lit("."), -count),
    )
    return F.array_remove(F.array_prepend(domains, F.concat(domain, "path")), "")


def _best_matching_rule(rules: Mapping[str, str]) -> Column:
    def match_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        in_domain = F.concat(F.lit("."), "host").endswith(f".{host}")
        return F.when(in_domain & F.col("path").startswith(slash + path), rule)

    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    )
    return F.coalesce(*map(match_rule, rules_by_priority), F.lit(None).cast("string"))
