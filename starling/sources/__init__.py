"""Readers for stored tables and raw review and transaction files."""

from starling.sources.reviews import (
    load_reviews_by_folder,
    load_reviews_json,
    load_reviews_json_quarantine,
    read_reviews_json,
)
from starling.sources.tables import read_reviews, read_table, read_targets, read_transactions
from starling.sources.transactions import load_transactions_csv, read_transactions_csv

__all__ = [
    "load_reviews_by_folder",
    "load_reviews_json",
    "load_reviews_json_quarantine",
    "load_transactions_csv",
    "read_reviews",
    "read_reviews_json",
    "read_table",
    "read_targets",
    "read_transactions",
    "read_transactions_csv",
]
