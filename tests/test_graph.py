"""Link reachability against a plain breadth-first search in Python."""

from collections import deque
from urllib.parse import urljoin

from pagetables.functions.html import find_all, parse_html
from pagetables.plans import graph_jobs
from pagetables.sources.tables import CrawlTables

START = "https://www.fightstats.test/athletes/all?gender=All&page=0"


def brute_force(spark, folder):
    t = CrawlTables(spark, folder)
    listing = {r.url for r in t.listing_pages.select("url").collect()}
    nodes = listing | {r.url for r in t.detail_pages.select("url").collect()}
    out = {}
    for df in (t.listing_pages, t.detail_pages):
        for r in df.where("status = 200").select("url", "html").collect():
            for a in find_all(parse_html(r.html), "a", None):
                href = a.attrs.get("href")
                if href is not None:
                    target = urljoin(r.url, href)
                    if target in nodes:
                        out.setdefault(r.url, set()).add(target)
    depth = {START: 0} if START in nodes else {}
    queue = deque(depth)
    while queue:
        u = queue.popleft()
        for v in out.get(u, ()):
            if v not in depth:
                depth[v] = depth[u] + 1
                queue.append(v)
    return {u: (d, "listing" if u in listing else "detail") for u, d in depth.items()}


def test_reachable_pages_and_depths(spark, data_root):
    folder = str((data_root / "odd").resolve())
    got = {r.url: (r.depth, r.kind) for r in graph_jobs.crawl_reachable(spark, folder).collect()}
    assert got == brute_force(spark, folder)
