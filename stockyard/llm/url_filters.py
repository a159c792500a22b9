"""URL allow and block rules that also reach the aliases of a blocked page.

A page is judged by the longest rule that fits its URL.  Pages without a rule are judged by
what they are equivalent to: pages that redirect to each other, name each other as canonical,
or are the mobile, ``www`` or slash-ended form of one address are one component, and a block of
any of them reaches all of them.  A rule of a page's own, allow or block, always goes first.

Rules look at host and path.  Pages with different query strings are different pages, since
many sites address their pages that way; only parameters that track visitors make no difference.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.operators.clusters import connected_components
from stockyard.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL_TAG = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
TAG_ADDRESS = r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)"""
TRACKING = r"(?i)^(utm_\w+|gclid|gbraid|wbraid|dclid|fbclid|msclkid|yclid|twclid|igshid|mc_cid|mc_eid|_ga|_gl)(=|$)"
REFRESH_ADDRESS = r"""(?is)<meta\b[^>]*http-equiv\s*=\s*["']?refresh\b[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    verdict: str  # allow or block
    host: str  # fits this host and all its subdomains
    path: str  # fits paths that start with it

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_query(url: Column) -> Column:
    """What follows the first ``?`` up to ``#`` or the end, without tracking parameters."""
    query = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1), F.lit(""))
    return F.array_join(F.filter(F.split(query, "&"), lambda parameter: ~parameter.rlike(TRACKING)), "&")


def longest_rule(rules: list[Rule], value: str, host: Column, path: Column) -> Column:
    """The name or verdict of the longest rule that fits; of two equally long ones, allow
    goes first.  Null if none fits."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.verdict == "allow")):
        found = F.when(rule.fits(host, path), getattr(rule, value)).otherwise(found)
    return found


def page_key(host: Column, path: Column, query: Column) -> Column:
    return F.xxhash64(host, path, query)


def alias_links(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Links (node, root) between addresses of one page: from each page to its canonical
    address, to where it redirects, and to the plain form of its own address.  ``blocked``
    tells whether a rule blocks an address that the page names, which may be no page here."""
    host, path, query, address = F.col("host"), F.col("path"), F.col("query"), F.col("address")
    canonical = F.regexp_extract(F.regexp_substr("html", F.lit(CANONICAL_TAG)), TAG_ADDRESS, 1)
    named = F.explode(F.array(canonical, F.regexp_extract("html", REFRESH_ADDRESS, 1)))
    written = F.regexp_replace("named", "(?i)&(amp|#38|#x26);", "&")
    folder = F.regexp_replace(path, "[^/]*$", "")
    full = (
        F.when(F.col("named").contains("://"), F.col("named"))
        .when(F.col("named").startswith("//"), F.concat(F.lit("http:"), "named"))
        .when(F.col("named").startswith("/"), F.concat(F.lit("http://"), host, "named"))
        .when(F.col("named").startswith("?"), F.concat(F.lit("http://"), host, path, "named"))
        .otherwise(F.concat(F.lit("http://"), host, folder, "named"))
    )
    stated = (
        pages.select("host", "path", "query", named.alias("named"))
        .where("named <> ''")
        .withColumn("named", written)
        .withColumn("address", full)
        .select(
            page_key(host, path, query).alias("node"),
            page_key(url_host(address), url_path(address), url_query(address)).alias("root"),
            longest_rule(rules, "verdict", url_host(address), url_path(address)).eqNullSafe("block").alias("blocked"),
        )
    )
    plain = page_key(F.regexp_replace(host, r"^(www|m)\.(?=[^.]+\.)", ""), F.regexp_replace(path, "/+$", ""), query)
    own = pages.select(page_key(host, path, query).alias("node"), plain.alias("root"), F.lit(False).alias("blocked"))
    return own.unionByName(stated).where("node <> root")


def judge_pages(pages: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict for each row of ``pages`` (page_id, url, html).

    ``rule`` names the longest rule that fits, or is null; ``verdict`` is that rule's, else
    block if an equivalent page is blocked by a rule, else allow.  A null URL, or one without
    ``://``, has an empty host and path, fits no rule and has no aliases.  Null html names no
    other address.  ``rules`` is a short list that becomes one conditional expression.
    """
    host, path, url = F.col("host"), F.col("path"), F.col("url")
    parsed = pages.select(
        "page_id", "html", url_host(url).alias("host"), url_path(url).alias("path"), url_query(url).alias("query")
    )
    judged = parsed.select(
        "page_id",
        "host",
        "path",
        longest_rule(rules, "name", host, path).alias("rule"),
        longest_rule(rules, "verdict", host, path).alias("own_verdict"),
        page_key(host, path, F.col("query")).alias("node"),
    )
    links = stored(alias_links(parsed.where("host <> ''"), rules), "page_links")
    components = connected_components(links.select("node", "root"))
    named = links.where("blocked").select(F.col("root").alias("node"))
    blocked = judged.where("own_verdict = 'block'").select("node").union(named).distinct()
    reached = (
        components.join(stored(components.join(blocked, "node").select("component").distinct(), "blocked_pages"), "component")
        .select("node", F.lit("block").alias("alias_verdict"))
    )
    verdict = F.coalesce("own_verdict", "alias_verdict", F.lit("allow"))
    return judged.join(reached, "node", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))
