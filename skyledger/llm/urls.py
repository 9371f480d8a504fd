"""Filter URLs by host and path rules, falling back to a weighted keyword blocklist."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.llm.documents import ascii_lower

# Terms where a single match indicates gambling, pornography, drug spam, piracy or fraud.
STRICT_TERMS = (
    "casino",
    "casinos",
    "sportsbook",
    "free-spins",
    "online-poker",
    "porn",
    "porno",
    "xxx",
    "hentai",
    "camgirls",
    "sexcam",
    "viagra",
    "cialis",
    "no-prescription",
    "warez",
    "keygen",
    "carding",
)
# Terms from the same categories, plus advertising and link spam, that also have legitimate uses.
SOFT_TERMS = {
    "bet": 1.0,
    "bets": 1.5,
    "betting": 1.5,
    "jackpot": 1.5,
    "poker": 1.0,
    "slots": 1.0,
    "adult": 1.5,
    "sex": 1.5,
    "nude": 1.5,
    "escort": 1.5,
    "dating": 1.0,
    "webcam": 1.0,
    "x": 0.5,
    "pills": 1.5,
    "pharmacy": 1.0,
    "payday": 1.5,
    "loans": 1.0,
    "replica": 1.5,
    "crack": 1.5,
    "torrent": 1.5,
    "ads": 1.0,
    "track": 1.0,
    "tracker": 1.0,
    "popup": 1.0,
    "click": 0.5,
    "spam": 1.5,
    "backlinks": 1.5,
    "farm": 0.5,
    "free": 0.5,
    "cheap": 0.5,
    "buy": 0.5,
    "win": 0.5,
    "bonus": 0.5,
}

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HITS = pa.struct(
    {
        "strict_hits": pa.int64(),
        "soft_hits": pa.int64(),
        "soft_weight": pa.float64(),
        "terms": pa.list_(pa.string()),
    }
)


class UrlRule(NamedTuple):
    """Applies `verdict` ('allow' or 'block') to a `path` prefix on `host` and its subdomains."""

    verdict: str
    host: str
    path: str


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host (from the first '://' to '/', '?' or '#'), or ''."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to '?' or '#'), or '' if there is no host."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


@dataclass(frozen=True)
class UrlFilter:
    """Classifies URLs by the longest matching rule, falling back to the keyword blocklist.

    The full URL is percent-decoded, lowercased and scanned for all terms in one pass with an
    Aho-Corasick automaton. A term matches only when it has no adjacent letter, so 'sussex' is not
    flagged. A URL is blocked by one strict term, or by at least `min_soft_terms` distinct soft
    terms with a total weight of at least `min_soft_weight`.

    Null and empty URLs are allowed. URLs are never truncated, duplicate rows get the same verdict,
    and ties between rules of equal length go to the first. Ids are passed through unchanged, empty
    input produces empty output, and extra columns are ignored regardless of name. Rules are inlined
    into the query plan, which suits a small, manually maintained list.
    """

    rules: Sequence[UrlRule] = ()
    strict_terms: Sequence[str] = STRICT_TERMS
    soft_terms: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0

    def __post_init__(self) -> None:
        if any(rule.verdict not in ("allow", "block") for rule in self.rules):
            raise ValueError("a rule's verdict is 'allow' or 'block'")

    def judge(self, pages: DataFrame) -> DataFrame:
        """Return `page_id`, `host`, `path`, `rule`, `verdict` and the term match columns."""
        parsed = pages.select(
            "page_id",
            url_host("url").alias("host"),
            url_path("url").alias("path"),
            self._hits("url").alias("hits"),
        ).withColumn("fitting", self._longest_rule(col("host"), col("path")))
        blocked_by_terms = (col("hits.strict_hits") > 0) | (
            (col("hits.soft_hits") >= self.min_soft_terms)
            & (col("hits.soft_weight") >= self.min_soft_weight)
        )
        verdict = coalesce(
            "fitting.verdict", when(blocked_by_terms, "block").otherwise("allow")
        )
        return parsed.select(
            "page_id",
            "host",
            "path",
            "fitting.rule",
            verdict.alias("verdict"),
            "hits.*",
        )

    def _longest_rule(self, host: Column, path: Column) -> Column:
        def match_rule(rule: UrlRule) -> Column:
            host_matches = (host == rule.host.lower()) | host.endswith(
                f".{rule.host.lower()}"
            )
            name = lit(rule.host + rule.path)
            verdict = lit(rule.verdict)
            result = struct(name.alias("rule"), verdict.alias("verdict"))
            return when(host_matches & path.startswith(rule.path), result)

        sorted_rules = sorted(self.rules, key=lambda rule: -len(rule.host + rule.path))
        no_match = lit(None).cast("struct<rule: string, verdict: string>")
        return coalesce(*map(match_rule, sorted_rules), no_match)

    def _hits(self, url_col: str) -> Column:
        strict_terms = {term.lower() for term in self.strict_terms}
        soft_weights = {
            term.lower(): weight for term, weight in self.soft_terms.items()
        }

        def summarise_matches(terms: list[str]) -> tuple:
            weights = [soft_weights[term] for term in terms if term not in strict_terms]
            return len(terms) - len(weights), len(weights), sum(weights), terms

        @arrow_udf(from_arrow_type(_HITS))
        def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            automaton = ahocorasick.Automaton()
            for term in (*strict_terms, *soft_weights):
                automaton.add_word(term, term)
            automaton.make_automaton()
            for urls in batches:
                matches = (
                    _find_whole_word_matches(automaton, url) for url in urls.to_pylist()
                )
                yield pa.array(list(map(summarise_matches, matches)), _HITS)

        return match_terms(url_col)


def _find_whole_word_matches(
    automaton: ahocorasick.Automaton, url: str | None
) -> list[str]:
    """Return the distinct terms that occur in a URL with no letter on either side."""
    if not url or not len(automaton):
        return []
    text = f" {unquote(url).lower()} "
    return sorted(
        {
            term
            for end_index, term in automaton.iter(text, 1, len(text) - 1)
            if not text[end_index - len(term)].isalpha()
            and not text[end_index + 1].isalpha()
        }
    )
