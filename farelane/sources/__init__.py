"""Reading trip files and storing tables."""

from farelane.sources.files import (
    TripInputs,
    conform_file,
    conform_trip_files,
    monthly_files,
    month_row_counts,
    stored_layout,
)
from farelane.sources.lake import Lake

__all__ = [
    "Lake",
    "TripInputs",
    "conform_file",
    "conform_trip_files",
    "month_row_counts",
    "monthly_files",
    "stored_layout",
]
