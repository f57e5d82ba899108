"""Constants for the two feed protocols and the daily search."""

# Feed identifiers: RANGE paginates by row offset, PAGED by page number.
RANGE = "range"
PAGED = "paged"
SOURCES = (RANGE, PAGED)

# Offers per page.
RANGE_PAGE_SIZE = 150
PAGED_PAGE_SIZE = 30

# Range feed offset limit: pagination stops after the first page that starts beyond this row.
RANGE_MAX_OFFSET = 3000

# Default parameters for the daily search.
DEFAULT_KEYWORD = "data"
DEFAULT_COUNTRY = "FR"
DEFAULT_INDEX = "offers_fr"
