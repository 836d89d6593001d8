"""Site layouts as data: selectors, card fields, attribute sections, URLs.

A ``SiteSpec`` tells the extraction operators where a site keeps its listing
cards, its advertised total and its detail-page attribute sections, and how
its listing and detail URLs are formed.  ``ATHLETE_DIRECTORY`` is the layout
of the athlete directory these jobs were first written for; other sites only
need another ``SiteSpec``.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Selector:
    """Elements with ``tag`` whose class matches ``cls``.

    ``cls`` is one class token, a full space-separated class list that must
    match exactly and in order, or (with ``regex=True``) a pattern searched in
    the class tokens.  ``None`` matches any element with the tag.
    """

    tag: str
    cls: str | None = None
    regex: bool = False


@dataclass(frozen=True)
class CardField:
    """One field of a listing card: the first element matching ``selector``.

    The field holds the element's text, or the attribute ``attr`` when given.
    ``clean`` strips whitespace and removes quote characters afterwards.
    """

    name: str
    selector: Selector
    attr: str | None = None
    clean: bool = False


# Value rules of detail sections: keep the text, read a percentage, or keep
# the first space-separated token.
VALUE_AS_IS = "as_is"
VALUE_PERCENT = "percent"
VALUE_FIRST_TOKEN = "first_token"


@dataclass(frozen=True)
class SectionSpec:
    """A detail-page section: containers holding parallel label/value lists."""

    name: str
    container: Selector
    label: Selector
    value: Selector
    value_rule: str = VALUE_AS_IS


@dataclass(frozen=True)
class SiteSpec:
    base_url: str
    listing_path: str
    detail_path: str
    page_size: int
    total: Selector
    card: Selector
    card_fields: tuple[CardField, ...]
    sections: tuple[SectionSpec, ...]
    # Column names that curated tables reserve for roster fields.
    roster_columns: tuple[str, ...] = field(
        default=("img", "nick-name", "name", "weight-class", "record", "slug")
    )
    # Renames applied after label normalisation, as (from, to) pairs.
    column_renames: tuple[tuple[str, str], ...] = ()

    def listing_url_prefix(self) -> str:
        return self.base_url + self.listing_path

    def detail_url_prefix(self) -> str:
        return self.base_url + self.detail_path


# The athlete directory's layout.  Class names are the site's own, including
# the site's spelling "althelete-total".
ATHLETE_DIRECTORY = SiteSpec(
    base_url="https://www.fightstats.test",
    listing_path="/athletes/all?gender=All&page=",
    detail_path="/athlete/",
    page_size=11,
    total=Selector("div", "althelete-total"),
    card=Selector("div", "c-listing-athlete-flipcard__front"),
    card_fields=(
        CardField("img", Selector("img", "image-style-teaser"), attr="src"),
        CardField(
            "nick_name",
            Selector("div", "field field--name-nickname field--type-string field--label-hidden"),
            clean=True,
        ),
        CardField("name", Selector("span", "c-listing-athlete__name"), clean=True),
        CardField(
            "weight_class",
            Selector(
                "div",
                "field field--name-stats-weight-class field--type-entity-reference "
                "field--label-hidden field__items",
            ),
            clean=True,
        ),
        CardField("record", Selector("span", "c-listing-athlete__record")),
    ),
    sections=(
        SectionSpec(
            "record",
            Selector("div", "c-record__promoted"),
            Selector("div", "c-record__promoted-text"),
            Selector("div", "c-record__promoted-figure"),
        ),
        SectionSpec(
            "accuracy",
            Selector("dl", "c-overlap__stats"),
            Selector("dt", "c-overlap__stats-text"),
            Selector("dd", "c-overlap__stats-value"),
        ),
        SectionSpec(
            "stats",
            Selector("div", "c-stat-compare__group", regex=True),
            Selector("div", "c-stat-compare__label"),
            Selector("div", "c-stat-compare__number"),
            value_rule=VALUE_PERCENT,
        ),
        SectionSpec(
            "wins",
            Selector("div", "c-stat-3bar__group"),
            Selector("div", "c-stat-3bar__label"),
            Selector("div", "c-stat-3bar__value"),
            value_rule=VALUE_FIRST_TOKEN,
        ),
        SectionSpec(
            "bio",
            Selector("div", "c-bio__field"),
            Selector("div", "c-bio__label"),
            Selector("div", "c-bio__text"),
        ),
    ),
    # Per-minute striking rates get a "-pm" suffix in curated tables.
    column_renames=(
        ("sig-str-landed", "sig-str-landed-pm"),
        ("sig-str-absorbed", "sig-str-absorbed-pm"),
    ),
)
