"""URL allowlisting and blocklisting with site rules and wildcard patterns.

Each rule compiles to a regular expression plus the complete tokens that a matching URL must
contain, and is indexed by whichever of those tokens is rarest in the URLs. Only the few candidate
rules found through a URL's tokens are evaluated, so cost is nearly independent of the rule count.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalmesh.llm.batches import Columns, add_computed_columns

# The index is shipped to every executor, so its size is capped.
MAX_RULES = 1_000_000

_TOKEN_PATTERN = "[a-z0-9]+"
_HOST_AND_PATH_PATTERN = re.compile("://([^/?#]*)([^?#]*)")
_SCHEMA = "host string, path string, rule string, pattern string, verdict string"


@dataclass(frozen=True)
class SiteRule:
    """Allows or blocks a host and its subdomains, for paths that start with `path`."""

    host: str
    path: str = ""
    allow: bool = False

    def __post_init__(self):
        if not self.host or "/" in self.host or self.path[:1] not in ("", "/"):
            raise ValueError(
                f"Not a host and an absolute path: {self.host!r}, {self.path!r}"
            )


@dataclass(frozen=True)
class PatternRule:
    """Allows or blocks URLs that contain a pattern, written in Adblock filter syntax.

    `*` matches any text, and `^` matches a separator or the end of the URL. A leading `||` anchors
    to the start of the host or one of its labels. A leading or trailing `|` anchors to that end of
    the URL. Matching is ASCII case-insensitive.
    """

    pattern: str
    allow: bool = False


# URLs that rarely contain prose: advertising and tracking hosts, gambling and adult hosts,
# account and shopping pages, and executables.
DEFAULT_PATTERNS = tuple(
    PatternRule(pattern)
    for group in (
        ("||ads.", "||ads-", "||adserver.", "||tracker.", "||tracking."),
        ("||casino.", "||casino-", "||porn.", "||porn-", "||xxx.", ".xxx^"),
        ("/login^", "/logout^", "/wp-admin/", "/checkout^", "?add-to-cart="),
        (".exe|", ".apk|", ".msi|"),
    )
    for pattern in group
)


def classify_urls(
    pages: DataFrame,
    sites: Sequence[SiteRule] = (),
    patterns: Sequence[PatternRule] = DEFAULT_PATTERNS,
) -> DataFrame:
    """Add each URL's `host` and `path`, the matching `rule` or `pattern`, and the `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`. It is ASCII-lowercased and
    includes any port. The path continues up to `?` or `#`. The longest matching site rule takes
    precedence, then the longest matching pattern; blocking wins ties. Unmatched URLs are allowed.

    A null URL, or one without `://`, has an empty host and path and matches no site rule. Each row
    is classified independently, including duplicates. Existing output columns are replaced.
    """
    if len(sites) + len(patterns) > MAX_RULES:
        raise ValueError(f"An index holds at most {MAX_RULES:,} rules.")
    rules = [*map(_compile_site_rule, sites), *map(_compile_pattern_rule, patterns)]
    rules.sort(
        key=lambda rule: (not rule.is_site, -len(rule.name), rule.allow, rule.name)
    )
    return add_computed_columns(
        pages, _RuleIndex(rules, _count_rule_tokens(pages, rules)), _SCHEMA, "url"
    )


@dataclass
class _CompiledRule:
    """A compiled rule. Site rules match the host and path; patterns match the lowercased URL."""

    name: str
    allow: bool
    is_site: bool
    expression: str
    tokens: list[str]

    @cached_property
    def regex(self) -> re.Pattern:
        return re.compile(self.expression, re.DOTALL)


def _compile_site_rule(rule: SiteRule) -> _CompiledRule:
    name = _ascii_lower(rule.host) + rule.path
    expression = r"(?:[^/]*\.)?" + re.escape(name) + ("" if rule.path else r"(?:/|\Z)")
    tokens = _extract_complete_tokens(
        "|" + _ascii_lower(name) + ("*" if rule.path else "|")
    )
    return _CompiledRule(name, rule.allow, True, expression, tokens)


def _compile_pattern_rule(rule: PatternRule) -> _CompiledRule:
    start, body, end = re.fullmatch(
        r"(\|{0,2})(.*?)(\|?)", _ascii_lower(rule.pattern), re.S
    ).groups()
    segments = [
        re.escape(segment).replace(r"\^", r"(?:[^\w.%-]|\Z)")
        for segment in body.split("*")
    ]
    segments[0] = {"": ".*?", "|": "", "||": r"[^/]*://(?:[^/?#]*?\.)??"}[
        start
    ] + segments[0]
    segments[-1] += r"\Z" if end else ""
    # Atomic groups commit each segment to its first match, preventing catastrophic backtracking.
    expression = "(?>" + ")(?>.*?".join(segments) + ")"
    tokens = _extract_complete_tokens((start or "*") + body + (end or "*"))
    return _CompiledRule(rule.pattern, rule.allow, False, expression, tokens)


def _extract_complete_tokens(pattern: str) -> list[str]:
    """Return the tokens not adjacent to a wildcard; the rest may be part of a longer URL token."""
    return re.findall(f"(?<![a-z0-9*]){_TOKEN_PATTERN}(?![a-z0-9*])", pattern)


def _count_rule_tokens(pages: DataFrame, rules: list[_CompiledRule]) -> dict[str, int]:
    """Count the occurrences of each rule token across all URLs."""
    tokens = pa.array(
        sorted({token for rule in rules for token in rule.tokens}), pa.string()
    )
    rule_tokens = pages.sparkSession.createDataFrame(pa.table({"token": tokens}))
    counts = (
        pages.select(
            F.explode(F.regexp_extract_all("url", F.lit(f"(?i){_TOKEN_PATTERN}"), 0))
        )
        .select(F.lower("col").alias("token"))
        .join(F.broadcast(rule_tokens), "token", "left_semi")
        .groupBy("token")
        .count()
    )
    return dict(counts.collect())


class _RuleIndex:
    """Inverted index of rules in precedence order, keyed by each rule's rarest token."""

    def __init__(self, rules: list[_CompiledRule], url_token_counts: dict[str, int]):
        rule_token_counts = Counter(token for rule in rules for token in rule.tokens)

        def frequency(token: str) -> tuple[int, int]:
            return url_token_counts.get(token, 0), rule_token_counts[token]

        self._matchers = rules
        # Rules with no complete token are keyed by the empty string, which every URL looks up.
        self._by_token = defaultdict(list)
        for rank, rule in enumerate(rules):
            self._by_token[min(rule.tokens, key=frequency, default="")].append(rank)

    def __call__(self, urls: pa.Array) -> Columns:
        return list(zip(*(self._judge(url or "") for url in urls.to_pylist())))

    def _judge(self, url: str) -> tuple[str, str, str | None, str | None, str]:
        parts = _HOST_AND_PATH_PATTERN.search(url)
        lower_url = _ascii_lower(url)
        host, path = (_ascii_lower(parts[1]), parts[2]) if parts else ("", "")
        tokens = {"", *re.findall(_TOKEN_PATTERN, lower_url)}
        for rank in sorted(
            rank for token in tokens for rank in self._by_token.get(token, ())
        ):
            rule = self._matchers[rank]
            if rule.regex.match(host + path if rule.is_site else lower_url):
                names = (rule.name, None) if rule.is_site else (None, rule.name)
                return host, path, *names, "allow" if rule.allow else "block"
        return host, path, None, None, "allow"


def _ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.encode().lower().decode()
