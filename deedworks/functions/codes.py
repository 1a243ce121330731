"""Mappings from the feed's source codes to the values stored in the tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from deedworks.functions.expressions import literal, is_in
from deedworks.functions.text import snake_case


@dataclass(frozen=True)
class CodeMap:
    """Lookup from source codes to stored values. Unmapped codes get ``default``, or pass through if it is unset."""

    known: Mapping[str, str]
    default: str | None = None
    snake_cased: bool = False

    def _key(self, text: str) -> str:
        return snake_case(text) if self.snake_cased else text

    def knows(self, text: str) -> str:
        """Check whether the code has a mapping."""
        return is_in(self._key(text), self.known)

    def fallback(self, text: str) -> str:
        """Return the value to store for an unmapped code."""
        return text if self.default is None else literal(self.default)

    def translate(self, text: str) -> str:
        """Map the code to its stored value."""
        entries = ", ".join(
            f"{literal(code)}, {literal(value)}" for code, value in self.known.items()
        )
        return f"coalesce(try_element_at(map({entries}), {self._key(text)}), {self.fallback(text)})"


# Source codes, spelled as the upstream exporters write them.
LISTING_STATUS = CodeMap(
    {"SOLD": "sold", "RENTED": "rented", "ACTIVE": "active", "PENDING": "pending"},
    "active",
)
DEAL_STATUS = CodeMap(
    {
        "SOLD": "completed",
        "RENTED": "completed",
        "ACTIVE": "pending",
        "PENDING": "in_escrow",
    },
    "pending",
)
PAYOUT_STATUS = CodeMap(
    {"Pending": "pending", "PAID": "paid", "Approved": "approved"}, "pending"
)
PROPERTY_TYPE = CodeMap(
    {
        "Co-op": "Cooperative",
        "TH": "Townhouse",
        "Condo": "Condominium",
        "SFH": "Single Family Home",
    }
)
APPOINTMENT_TYPE = CodeMap({"Final walkthrough": "inspection"}, "showing")
DOCUMENT_TYPE = CodeMap(
    {
        "Title Report": "title_report",
        "Inspection": "inspection_report",
        "Appraisal": "appraisal",
        "Disclosure": "disclosure",
        "Contract": "contract",
        "Insurance": "insurance",
    },
    "other",
)
LEAD_SOURCE = CodeMap(
    {
        "Website": "website",
        "Social Media": "social_media",
        "Referral": "referral",
        "Walk-in": "walk_in",
        "Open House": "walk_in",
        "Direct Marketing": "advertisement",
        "Direct Mail": "advertisement",
    },
    "other",
)
CAMPAIGN_TYPE = CodeMap(
    {
        "online": "online",
        "online_marketing": "online",
        "social_media": "social_media",
        "social_media_campaign": "social_media",
        "print": "print",
        "print_advertising": "print",
        "email": "email",
        "email_campaign": "email",
        "direct_mail": "direct_mail",
        "community_event": "open_house",
        "open_house": "open_house",
    },
    "online",
    snake_cased=True,
)
