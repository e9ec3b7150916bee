"""Default parameters of the blacklisting experiment.

The standard experiment: 17 day files, five-day training
windows (so target days 6..17), eight EWMA decay rates, list lengths and the
rank/regularisation of the factorisation models.
"""

# Number of day files in the log and length of a training window, in day files.
TOTAL_DAYS = 17
WINDOW = 5

# EWMA decay rates of the alpha sweep: 0.60, 0.65, ..., 0.95.
ALPHAS = (0.60, 0.65, 0.70, 0.75, 0.80, 0.85, 0.90, 0.95)
ALPHA = 0.9

# Blacklist lengths: EWMA and count-weighted ALS lists, and ridge ALS lists.
K = 2000
RIDGE_K = 2500

# Factorisation settings shared by both ALS models.
RANK = 5
REG = 1.0
ITERATIONS = 10

# Decimal places that scores are rounded to before ranking, so that the order of
# floating-point additions cannot split ties.
EWMA_PRECISION = 10
ALS_PRECISION = 6
FACTOR_PRECISION = 9

# Calendar date of day file 1 in the bundled data set.
FIRST_FILE_DATE = "2025-03-03"


def target_days(window: int = WINDOW, total_days: int = TOTAL_DAYS) -> list[int]:
    """Target days that have a full window before them: window+1 .. total_days."""
    return list(range(window + 1, total_days + 1))
