"""Enumerated values used in published tables."""

# Labels a model returns for headline relevance.
RELEVANCE_CLASSES = ("0", "1")

# Asset classes that can be assigned to a headline.
ASSETS = (
    "Eurostoxx50",
    "VSTOXX",
    "Bund_Futures",
    "DAX",
    "CAC40",
    "EUR_USD",
    "Oil",
    "iTraxx_Europe",
)
NO_ASSET = "None"
ASSET_CLASSES = (*ASSETS, NO_ASSET)

# Placeholder asset for irrelevant headlines.
NOT_APPLICABLE = "N/A"

# Risk priorities in display order.
HIGH_PRIORITY = "HIGH_PRIORITY"
MEDIUM_PRIORITY = "MEDIUM_PRIORITY"
LOW_PRIORITY = "LOW_PRIORITY"

# Hosted classifier endpoints in the reply log.
SMALL_MODEL = "small_model"
LARGE_MODEL = "large_model"

# Entity resolution statuses, and the fixed messages for the last two.
MATCHED = "matched"
AMBIGUOUS = "ambiguous"
NO_MATCHING = "no_matching"
NO_CANDIDATES = "no_candidates"
ERROR = "error"
NO_CANDIDATES_REASON = "No candidates found via similarity search"
ERROR_PREFIX = "Error occurred: "

# Default number of candidates returned by a search.
DEFAULT_CANDIDATES = 5

# Number of dimensions in a name vector.
VECTOR_SIZE = 32
