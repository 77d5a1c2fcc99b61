"""URL allow and block rules, with blocks propagated to a page's aliases.

Redirects and canonical links identify two addresses as the same page. A block on one address propagates to every
other address in its connected component, except those that a rule explicitly allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.frames import join_aggregate
from stockledger.llm.columns import WHITESPACE, ascii_lower, bind_once, null_to_empty
from stockledger.llm.rows import left_join_null_safe
from stockledger.operators.components import component_roots
from stockledger.sources.scratch import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Also match comments and scripts so that any tags inside them are skipped.
_HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, group_index)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if there is no ``://``."""
    return _extract_url_part(url, 2)


def extract_address(url: Column) -> Column:
    """Extract the host, path and query, which identify a page regardless of scheme and fragment."""
    return F.concat(extract_host(url), extract_path(url), _extract_url_part(url, 3))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    normalized_path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return F.when(path.contains("/."), normalized_path).otherwise(path)


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve ``href`` against the ``base`` URL (RFC 3986) and drop the fragment."""
    scheme = F.substring_index(base, "://", 1)
    base_dir = F.regexp_extract(extract_path(base), r"(?s)\A(.*)/", 1)
    origin = F.concat(scheme, F.lit("://"), _extract_url_part(base, 1))
    prefix = (
        F.when(href.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(href.startswith("//"), F.concat(scheme, F.lit(":")))
        .when(href.startswith("/"), origin)
        .when(href.startswith("?"), F.concat(origin, extract_path(base)))
        .when(href.startswith("#") | (href == ""), F.substring_index(base, "#", 1))
        .otherwise(F.concat(origin, base_dir, F.lit("/")))
    )

    def normalize_url(url: Column) -> Column:
        url_origin = F.regexp_substr(url, F.lit(r"\A[^:/?#]+://[^/?#]+"))
        return F.concat(
            url_origin,
            _remove_dot_segments(extract_path(url)),
            _extract_url_part(url, 3),
        )

    return bind_once(F.concat(prefix, href), normalize_url)


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
    return F.replace(
        F.btrim(value, F.lit(WHITESPACE + "\"'")), F.lit("&amp;"), F.lit("&")
    )


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Return ``url``, ``target`` and ``kind`` for each canonical link and meta refresh redirect in ``html``.

    Relative targets are resolved against the page URL. Null or empty HTML produces no links.
    """
    tags = pages.select(
        "url",
        F.explode(F.regexp_extract_all("html", F.lit(_HEAD_TAGS_PATTERN), 1)).alias(
            "tag"
        ),
    )
    tag = F.col("tag")
    is_canonical = _extract_attribute(tag, "rel").rlike(r"(?i)(\A|\s)canonical(\s|\z)")
    is_redirect = F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
    redirect_href = F.regexp_extract(
        _extract_attribute(tag, "content"),
        r"""(?is)[;,]\s*(?:url\s*=\s*)?['"]?(.*)""",
        1,
    )
    hrefs = tags.filter(tag.rlike("(?i)canonical|refresh")).select(
        "url",
        F.when(is_canonical, _extract_attribute(tag, "href"))
        .when(is_redirect, redirect_href)
        .alias("href"),
        F.when(is_canonical, "canonical").otherwise("redirect").alias("kind"),
    )
    target = resolve_url(F.col("url"), F.col("href")).alias("target")
    return hrefs.filter(F.col("href") != "").select("url", target, "kind").dropna()


def infer_canonical_links(pages: DataFrame) -> DataFrame:
    """Link each non-canonical ``url`` to its canonical form, using the same schema as ``extract_declared_links``.

    Canonicalization strips a ``www.`` or ``m.`` host prefix, ``utm_`` parameters and the path's trailing slash.
    """
    address = extract_address(F.col("url"))
    host = F.regexp_replace(extract_host(F.col("url")), r"\A(www|m)\.(?=.+\.)", "")
    parameters = F.split(F.substr(_extract_url_part(F.col("url"), 3), F.lit(2)), "&")
    query = F.array_join(
        F.filter(parameters, lambda parameter: ~parameter.startswith("utm_")), "&"
    )
    path = F.concat(
        F.lit("/"), F.regexp_replace(extract_path(F.col("url")), r"\A/|/\z", "")
    )
    canonical = F.concat_ws("?", F.concat(host, path), F.nullif(query, F.lit("")))
    target = F.concat(
        F.substring_index("url", "://", 1), F.lit("://"), canonical
    ).alias("target")
    return pages.filter((host != "") & (canonical != address)).select(
        "url", target, F.lit("implied").alias("kind")
    )


def _match_longest_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``address``, ``rule`` and ``allowed`` for each address's longest matching rule, omitting unmatched ones."""
    valid_rules = rules.filter(
        F.col("host").isNotNull() & F.col("action").isin("allow", "block")
    ).select(
        ascii_lower(F.col("host")).alias("domain"),
        null_to_empty("path").alias("prefix"),
        (F.col("action") == "allow").alias("allowed"),
    )
    max_labels = (
        valid_rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    url = F.concat(F.lit("://"), "address")
    parsed_addresses = addresses.select(
        "address", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    domain_suffixes = F.array(
        *(
            F.substring_index("host", ".", -n_labels)
            for n_labels in range(1, max_labels + 1)
        )
    )
    matches = (
        parsed_addresses.withColumn(
            "domain", F.explode(F.array_distinct(domain_suffixes))
        )
        .join(valid_rules, "domain")
        .filter(F.col("path").startswith(F.col("prefix")))
    )
    rule = F.concat("domain", "prefix")
    longest_match = F.max(
        F.struct(F.length(rule), "allowed", rule.alias("rule"))
    ).alias("longest")
    return (
        matches.groupBy("address")
        .agg(longest_match)
        .select("address", "longest.rule", "longest.allowed")
    )


def apply_url_rules(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``alias_group`` and ``blocked_by`` for each row's ``url``.

    ``rules`` has ``host``, ``path`` and ``action`` (allow or block). A rule matches URLs on its host or any subdomain
    whose path starts with the rule's path. The longest matching rule determines the verdict, and allow wins ties.

    ``links`` has ``url`` and ``target``, and may combine declared links, inferred links and a crawler's redirect log.
    Alias groups include chains, cycles and uncrawled addresses. A URL with no matching rule is allowed unless a rule
    blocks one of its aliases, in which case ``blocked_by`` is the first such alias in sort order. An allow rule applies
    only to the URLs it matches, not to their aliases. ``alias_group`` is the group's first address in sort order.

    A URL that is null or has no ``://`` gets an empty host and path, and no aliases. Rules with a null host or an
    unknown action are ignored. Duplicate rows are preserved, and existing columns with the output names are
    overwritten. Empty ``pages`` returns no rows, and empty ``rules`` allows every page.
    """
    valid_links = links.filter(
        (extract_host(F.col("url")) != "") & (extract_host(F.col("target")) != "")
    )
    edges = materialize(
        valid_links.select(
            *(extract_address(F.col(name)).alias(name) for name in ("url", "target"))
        )
    )
    roots = component_roots(edges, "url", "target").toDF("address", "root")
    crawled_addresses = pages.select(extract_address(F.col("url")).alias("address"))
    addresses = crawled_addresses.union(
        edges.select(F.explode(F.array("url", "target")))
    ).distinct()
    address_rules = materialize(
        addresses.join(_match_longest_rules(addresses, rules), "address", "left")
        .join(roots, "address", "left")
        .select(
            "address",
            "rule",
            "allowed",
            F.coalesce("root", "address").alias("alias_group"),
        )
    )

    blocked_groups = (
        address_rules.filter(~F.col("allowed"))
        .groupBy("alias_group")
        .agg(F.min("address").alias("blocker"))
    )
    is_allowed = F.coalesce("allowed", F.col("blocker").isNull())
    verdicts = join_aggregate(
        address_rules, blocked_groups, "alias_group", "left"
    ).select(
        "address",
        "rule",
        F.when(is_allowed, "allow").otherwise("block").alias("verdict"),
        "alias_group",
        F.when(F.col("rule").isNull(), F.col("blocker")).alias("blocked_by"),
    )
    parsed_pages = pages.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    return left_join_null_safe(
        parsed_pages, verdicts, {"address": extract_address(F.col("url"))}
    )
