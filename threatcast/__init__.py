"""threatcast: predictive per-victim IP blacklisting on Spark.

Daily attack logs are cleaned into typed tables, victim/subnet pairs are scored
over sliding windows with exponential or linear time decay, the rating matrix is
completed with alternating least squares, each victim gets a ranked blacklist of
/24 subnets, and the lists are backtested against the following day's attacks.
Every step is a DataFrame-to-DataFrame function, so one Spark plan covers all
windows, decay parameters and models at once.
"""

from threatcast.defaults import ALPHAS, TOTAL_DAYS, WINDOW

__all__ = ["ALPHAS", "TOTAL_DAYS", "WINDOW"]
