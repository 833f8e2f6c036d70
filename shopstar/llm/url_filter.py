"""URL filters: host and path rules, then a tree of path templates per host.

Where no rule fits, a page is judged by the template of its address.  Path
segments that few addresses of a host share, such as numbers and titles,
become wildcards.  The templates of a host form a tree.  A branch whose share
of poor labelled pages doesn't differ from that of its parent by more than
chance is merged with it; one that does differ keeps its own share, smoothed
towards its parent's.  Templates with too small a share of good pages are
blocked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.session import materialize

#: A segment stays as it is if so many addresses of its branch have it.
MIN_PAGES = 5
#: A branch is its own if its share of good pages is so many standard errors off its parent's.
APART = 2.5
#: Weight of the parent's share, in pages.
SMOOTHING = 10.0
#: Templates with a smaller share of good pages are blocked.
MIN_PURITY = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (a host and the start of a path, as in
    ``example.com/de/``) that fits the host or a parent domain of it."""

    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)

    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in ordered), F.lit(None).cast("string"))


def add_templates(addresses: DataFrame) -> DataFrame:
    """Add ``templates`` to ``addresses`` (``host``, ``path``): the branches of
    the host's tree that a path runs through, from the root on.

    The tree grows level by level while any branch has ``MIN_PAGES`` addresses
    that go on; what is left of a path then is one wildcard.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    walked = addresses.withColumn("segments", segments).withColumn("templates", F.array(F.lit("/")))
    here, at = F.element_at("templates", -1), 0
    while True:
        goes_on, segment = F.size("segments") > at, F.get("segments", F.lit(at))
        inside = walked.filter(goes_on).select("host", here.alias("branch"), segment.alias("segment"))
        largest = inside.groupBy("host", "branch").count().agg(F.max("count")).first()[0] or 0
        if largest < MIN_PAGES:
            rest = F.array(F.concat(here, F.lit("**/")))
            return walked.withColumn("templates", F.when(goes_on, F.concat("templates", rest)).otherwise(F.col("templates"))).drop("segments")
        fixed = inside.groupBy("host", "branch", "segment").agg(F.count(F.lit(1)).alias("pages")).filter(F.col("pages") >= MIN_PAGES)
        fixed = fixed.select(F.col("host").alias("of_host"), F.col("branch").alias("of_branch"), "segment")
        on = (F.col("host") == F.col("of_host")) & (here == F.col("of_branch")) & (segment == F.col("segment"))
        child = F.concat(here, F.coalesce("segment", F.lit("*")), F.lit("/"))
        grown = F.when(goes_on, F.concat("templates", F.array(child))).otherwise(F.col("templates"))
        walked = materialize(
            walked.join(fixed, on, "left").withColumn("templates", grown).drop("of_host", "of_branch", "segment"), "templates"
        )
        at += 1


def template_purity(addresses: DataFrame) -> DataFrame:
    """Per ``host`` and ``template`` the share of good pages, from
    ``addresses`` (``host``, ``templates``, ``good``: 1, 0 or null)."""
    labelled = addresses.filter("good is not null").select("host", "good", F.posexplode("templates").alias("depth", "template"))
    counts = labelled.groupBy("host", "depth", "template").agg(F.count("good").alias("n"), F.sum("good").alias("n_good"))
    counts = materialize(counts, "template-labels")
    everywhere = counts.filter("depth = 0").agg((F.sum("n_good") / F.sum("n")).alias("parent_purity"))
    deepest = counts.agg(F.max("depth")).first()[0]
    level, levels = None, []
    for depth in range((deepest if deepest is not None else -1) + 1):
        own = counts.filter(F.col("depth") == depth)
        if level is None:
            own = own.crossJoin(F.broadcast(everywhere))  # one row
        else:
            up = F.regexp_replace("template", "[^/]*/$", "")
            above = level.select("host", F.col("template").alias("above"), F.col("purity").alias("parent_purity"))
            own = own.withColumn("above", up).join(above, ["host", "above"]).drop("above")
        base = F.col("parent_purity")
        error = F.sqrt(F.greatest(base * (1 - base), F.lit(0.01)) / F.col("n"))
        differs = F.abs(F.col("n_good") / F.col("n") - base) > APART * error
        smoothed = (F.col("n_good") + SMOOTHING * base) / (F.col("n") + SMOOTHING)
        level = own.withColumn("purity", F.when(differs, smoothed).otherwise(base)).drop("parent_purity")
        level = materialize(level, "template-purity")
        levels.append(level.select("host", "template", "purity"))
    empty = counts.select("host", "template", F.lit(1.0).alias("purity")).limit(0)
    return reduce(DataFrame.unionByName, levels, empty)


def judge_urls(
    pages: DataFrame, labels: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Allow or block every row of ``pages`` by its url.

    ``rules`` maps a host and path start to ``allow`` or ``block``; it is a
    list that people keep.  ``labels`` has a ``url`` and ``good`` (1 or 0).
    Returns the id, ``host``, ``path``, ``rule`` (null where none fits),
    ``verdict`` and ``template`` (the most specific one with labelled pages).

    A null url, or one without ``://``, has an empty host and path and is
    judged with the others of that kind.  Without labels, what no rule fits is
    allowed.  Repeated rows are judged alike; an empty table gives no rows.
    """

    def parsed(frame: DataFrame, url: str, *others: Column) -> DataFrame:
        return frame.select(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), *others)

    known = labels.filter("url is not null and good is not null")
    both = parsed(pages, url_col, F.col(id_col).alias("id"), F.lit(None).cast("int").alias("good"), F.lit(True).alias("asked"))
    both = both.unionByName(
        parsed(known, "url", F.col("good").cast("int").alias("good"), F.lit(False).alias("asked")), allowMissingColumns=True
    )
    walked = add_templates(both)
    purity = template_purity(walked).select(F.col("host").alias("of_host"), "template", "purity")
    # An address belongs to the deepest of its branches that has labelled pages.
    branches = walked.filter("asked").select("host", "templates").distinct()
    of_branch = (F.col("host") == F.col("of_host")) & (F.col("branch") == F.col("template"))
    judged = branches.select("host", "templates", F.explode("templates").alias("branch")).join(purity, of_branch)
    judged = judged.groupBy(F.col("host").alias("of_host"), F.col("templates").alias("of_templates")).agg(
        F.max_by(F.struct("template", "purity"), F.size(F.split("template", "/"))).alias("found")
    )
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.coalesce(*(F.when(F.col("rule") == r, F.lit(verdict)) for r, verdict in rules.items()), F.lit(None))
    by_template = F.when(F.col("found.purity") < MIN_PURITY, "block").otherwise("allow")
    return (
        walked.filter("asked")
        .join(judged, (F.col("host") == F.col("of_host")) & (F.col("templates") == F.col("of_templates")), "left")
        .withColumn("rule", rule)
        .select(
            F.col("id").alias(id_col),
            "host",
            "path",
            "rule",
            F.coalesce(by_rule, by_template).alias("verdict"),
            F.col("found.template").alias("template"),
        )
    )


#: Rules of the crawl: the longest one that fits decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the addresses of all pages.

    An address names its document by the last number in its path; a page is
    good if that document was marked as good and not toxic.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    number = F.regexp_extract(path_of(F.col("url")), r"([0-9]{1,18})[^0-9/]*/?$", 1)
    marks = spark.read.parquet(f"{folder}/labels.parquet").select(
        "doc_id", (F.coalesce("quality", F.lit(1)) * (1 - F.coalesce("toxic", F.lit(0)))).alias("good")
    )
    numbered = pages.select("url", number.alias("number")).filter("number != ''")
    labels = numbered.withColumn("doc_id", F.col("number").cast("bigint")).join(marks, "doc_id").select("url", "good")
    return judge_urls(pages, labels, RULES)
