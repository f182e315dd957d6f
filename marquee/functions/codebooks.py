"""Code books: the fixed label lists that give each dimension its ids.

An id is the 1-based position of a label in its list.  Matching is on the
clean form of a label (lower-cased, surrounding spaces removed), so case and
padding of the raw text do not matter while inner spaces and punctuation do.
An unknown or NULL label has no id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CodeBook:
    """One dimension's label list and the column names it produces."""

    clean_column: str  # column of the clean campaign table holding the label
    id_column: str     # id column of the dimension and the fact
    label_column: str  # label column of the dimension and the wide views
    table: str         # dimension table name
    labels: tuple[str, ...]

    def encode(self, clean_label: Column) -> Column:
        """Id of a clean label, NULL when it matches no entry."""
        return encode(clean_label, self.labels)

    def decode(self, code: Column) -> Column:
        """Code-book spelling of an id, NULL for NULL or out-of-range ids."""
        return decode(code, self.labels)

    def display(self, clean_label: Column) -> Column:
        """Code-book spelling when the label matches, else the clean label itself."""
        return F.coalesce(self.decode(self.encode(clean_label)), clean_label)


# Campaign types, in id order.
CAMPAIGN_TYPES = ("Email", "Influencer", "Display", "Social Media", "Search")
# Channels, in id order.
CHANNELS = ("Google Ads", "YouTube", "Facebook", "Instagram", "Email", "Website")
# Companies, in id order.
COMPANIES = ("Innovate Industries", "NexGen Systems", "Alpha Innovations",
             "DataTech Solutions", "TechCorp")
# Customer segments, in id order.
CUSTOMER_SEGMENTS = ("Health & Wellness", "Fashionistas", "Outdoor Adventurers",
                     "Foodies", "Tech Enthusiasts")
# Languages, in id order.
LANGUAGES = ("Spanish", "German", "French", "Mandarin", "English")
# Target audiences, in id order.
TARGET_AUDIENCES = ("Men 18-24", "Women 35-44", "Men 25-34", "All Ages", "Women 25-34")

CAMPAIGN = CodeBook("campaign_type", "campaign_type_id", "campaign_type_name", "dim_campaign",
                    CAMPAIGN_TYPES)
CHANNEL = CodeBook("channel_used", "channel_id", "channel_type", "dim_channel", CHANNELS)
COMPANY = CodeBook("company", "company_id", "company_name", "dim_company", COMPANIES)
CUSTOMER_SEGMENT = CodeBook("customer_segment", "customer_segment_id", "customer_segment_type",
                            "dim_customer_segment", CUSTOMER_SEGMENTS)
LANGUAGE = CodeBook("language", "language_id", "language_type", "dim_language", LANGUAGES)
TARGET_AUDIENCE = CodeBook("target_audience", "audience_id", "audience_type",
                           "dim_target_audience", TARGET_AUDIENCES)

# All six, keyed by dimension table name.
CODE_BOOKS: dict[str, CodeBook] = {
    book.table: book
    for book in (CAMPAIGN, CHANNEL, COMPANY, CUSTOMER_SEGMENT, LANGUAGE, TARGET_AUDIENCE)
}


def encode(clean_label: Column, labels: tuple[str, ...]) -> Column:
    """Look a clean label up in a literal map of lower-cased entries.

    The map is a constant, so Catalyst folds it once and the lookup stays in
    generated code; no join is needed to turn a label into its id.
    """
    pairs = []
    for position, label in enumerate(labels, start=1):
        pairs += [F.lit(label.lower()), F.lit(position)]
    return F.try_element_at(F.create_map(*pairs), clean_label).cast("int")


def decode(code: Column, labels: tuple[str, ...]) -> Column:
    """Code-book spelling of an id, NULL outside 1..len(labels)."""
    return F.try_element_at(F.array(*[F.lit(label) for label in labels]), code.cast("int"))
