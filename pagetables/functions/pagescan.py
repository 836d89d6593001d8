"""Arrow batch functions that turn stored HTML into raw extracted strings.

Each function takes an iterator of ``pyarrow.RecordBatch`` holding an
``html`` column (and, for links, a ``url`` column) and yields batches with the
pass-through columns plus the extracted values.  They parse each page once and
return raw text only; cleaning, filtering and merging happen afterwards in
Spark expressions.  Selector settings arrive as plain tuples so that workers
need nothing but the standard library and pyarrow.  Batches are parsed a few
pages at a time, so that a task's memory doesn't depend on their size.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pyarrow as pa

from pagetables.functions.html import compile_class, find_all, find_each, parse_html, wanted_by

#: Pages whose texts and results a task holds as Python objects at a time.
PAGES_AT_ONCE = 100
#: Resolved links that a task remembers at a time.
LINKS_REMEMBERED = 10_000
#: Elements that link to other pages.
LINK = "a", None


def _few_pages(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def _compile(selector):
    tag, cls, regex = selector
    return tag, compile_class(cls, regex)


def _links(root, base, known):
    """Resolved hrefs; ``known`` remembers those that depend only on the page's host."""
    out = []
    scheme, _, rest = (base or "").partition("://")
    host = scheme, rest.partition("/")[0]
    for el in find_all(root, *LINK):
        href = el.attrs.get("href")
        if href is None:
            continue
        link = known.get((host, href))
        if link is None:
            try:
                link = urljoin(base or "", href)
            except ValueError:
                continue
            if href.startswith("/") and rest:
                if len(known) >= LINKS_REMEMBERED:
                    known.clear()
                known[host, href] = link
        out.append(link)
    return out


def _passthrough(batch, keep):
    return [batch.column(batch.schema.get_field_index(name)) for name in keep]


def scan_listing_batches(batches, keep, total_sel, card_sel, fields, want_links):
    """Per page: advertised-total text, card field texts, optional links.

    ``fields`` holds ``(name, selector, attr)`` per card field.  A field with
    an attribute gives that attribute of the first matching element, or ''
    when the element or the attribute is missing; a text field gives the
    element's text, or '' when no element matches.
    """
    page_parts = _compile(total_sel), _compile(card_sel)
    card_parts = tuple(_compile(sel) for _, sel, _ in fields)
    wanted = wanted_by([*page_parts, *card_parts, *([LINK] if want_links else [])])
    card_type = pa.struct([(name, pa.string()) for name, _, _ in fields])
    known, known_links, known_page_parts, known_card_parts = {}, {}, {}, {}
    for batch in _few_pages(batches):
        htmls = batch.column(batch.schema.get_field_index("html")).to_pylist()
        urls = batch.column(batch.schema.get_field_index("url")).to_pylist() if want_links else None
        totals, cards, links = [], [], []
        for i, text in enumerate(htmls):
            root = parse_html(text, known, wanted)
            page_totals, boxes = find_each(root, page_parts, known_page_parts)
            totals.append(page_totals[0].text() if page_totals else None)
            page_cards = []
            for card in boxes:
                row = {}
                for (name, _, attr), found in zip(fields, find_each(card, card_parts, known_card_parts)):
                    if not found:
                        row[name] = ""
                    elif attr is not None:
                        row[name] = found[0].attrs.get(attr, "")
                    else:
                        row[name] = found[0].text()
                page_cards.append(row)
            cards.append(page_cards)
            if want_links:
                links.append(_links(root, urls[i], known_links))
        arrays = _passthrough(batch, keep)
        arrays.append(pa.array(totals, type=pa.string()))
        arrays.append(pa.array(cards, type=pa.list_(card_type)))
        names = list(keep) + ["total_text", "cards"]
        if want_links:
            arrays.append(pa.array(links, type=pa.list_(pa.string())))
            names.append("links")
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def scan_detail_batches(batches, keep, sections, want_links):
    """Per page: one entry per section container with its label and value texts.

    ``sections`` holds ``(container, label, value)`` selectors in section
    order.  Containers are numbered from 0 within their section; labels and
    values are the container's matching descendants in document order.
    """
    compiled = [tuple(_compile(sel) for sel in spec) for spec in sections]
    containers = tuple(container for container, _, _ in compiled)
    wanted = wanted_by([*(part for parts in compiled for part in parts), *([LINK] if want_links else [])])
    known, known_links, known_containers = {}, {}, {}
    known_parts = [{} for _ in compiled]
    entry_type = pa.struct(
        [
            ("section", pa.int32()),
            ("container_pos", pa.int32()),
            ("labels", pa.list_(pa.string())),
            ("values", pa.list_(pa.string())),
        ]
    )
    for batch in _few_pages(batches):
        htmls = batch.column(batch.schema.get_field_index("html")).to_pylist()
        urls = batch.column(batch.schema.get_field_index("url")).to_pylist() if want_links else None
        out, links = [], []
        for i, text in enumerate(htmls):
            root = parse_html(text, known, wanted)
            entries = []
            for number, boxes in enumerate(find_each(root, containers, known_containers)):
                for pos, box in enumerate(boxes):
                    labels, values = find_each(box, compiled[number][1:], known_parts[number])
                    entries.append(
                        {
                            "section": number,
                            "container_pos": pos,
                            "labels": [el.text() for el in labels],
                            "values": [el.text() for el in values],
                        }
                    )
            out.append(entries)
            if want_links:
                links.append(_links(root, urls[i], known_links))
        arrays = _passthrough(batch, keep)
        arrays.append(pa.array(out, type=pa.list_(entry_type)))
        names = list(keep) + ["sections"]
        if want_links:
            arrays.append(pa.array(links, type=pa.list_(pa.string())))
            names.append("links")
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def scan_link_batches(batches, keep):
    """Per page: the href of every ``a`` element, resolved against the page url."""
    known, known_links, wanted = {}, {}, wanted_by([LINK])
    for batch in _few_pages(batches):
        htmls = batch.column(batch.schema.get_field_index("html")).to_pylist()
        urls = batch.column(batch.schema.get_field_index("url")).to_pylist()
        links = [_links(parse_html(text, known, wanted), urls[i], known_links) for i, text in enumerate(htmls)]
        arrays = _passthrough(batch, keep)
        arrays.append(pa.array(links, type=pa.list_(pa.string())))
        yield pa.RecordBatch.from_arrays(arrays, names=list(keep) + ["links"])
