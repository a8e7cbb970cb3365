"""Business rules shared by all jobs."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class Rules:
    """Business rules for search filtering, order attribution, volume buckets and intents.

    Attributes:
        cutoff: first day that is computed from events; earlier days come from the archives.
        experience: the storefront whose searches are reported.
        excluded_search_types: LIKE patterns for search types that are not intentional user queries.
        search_zone: time zone used to derive search dates.
        local_zone: time zone of the source visit dates, also used to derive order dates.
        checkout_label: the conversion event that represents an order.
        search_features: product features that attribute an order to search.
        excluded_business_lines: business lines whose stores do not count as vertical stores.
        bucket_shares: upper bounds on cumulative session share for the head, torso and tail.
        item_threshold: item score above which a term has item intent rather than store intent.
        vertical_threshold: minimum intent share for a term to belong to a vertical.
    """

    cutoff: date = date(2023, 11, 1)
    experience: str = "primary"
    excluded_search_types: tuple[str, ...] = ("%store_sugg%", "%bounced%", "%addon%")
    search_zone: str = "UTC"
    local_zone: str = "America/Los_Angeles"
    checkout_label: str = "checkout_success"
    search_features: tuple[str, ...] = (
        "Autocomplete",
        "Core Search",
        "Cuisine Filter",
        "Vertical Search",
    )
    excluded_business_lines: tuple[str, ...] = ("Packages", "Cannabis")
    bucket_shares: tuple[Decimal, ...] = (
        Decimal("0.57"),
        Decimal("0.8"),
        Decimal("0.9"),
    )
    item_threshold: float = 0.7
    vertical_threshold: float = 0.005

    def __post_init__(self) -> None:
        bounds = [0, *self.bucket_shares, 1]
        if len(self.bucket_shares) != 3 or bounds != sorted(bounds):
            raise ValueError(
                "bucket_shares must be three rising shares between 0 and 1"
            )

    @classmethod
    def from_toml(cls, text: str) -> Rules:
        """Parse rules from a TOML document, using the defaults for any omitted attributes."""
        settings = tomllib.loads(text, parse_float=Decimal)
        for name, value in settings.items():
            if isinstance(value, list):
                settings[name] = tuple(value)
            elif isinstance(value, Decimal):
                settings[name] = float(value)
        return cls(**settings)


DEFAULT_RULES = Rules()
