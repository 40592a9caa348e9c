"""marketsnap: Spark jobs for periodic crypto-market snapshots.

Landed API responses become day-partitioned raw histories; the newest batch yields the
arbitrage table (best cross-exchange route per asset) and the market overview (typed assets
with a trend label), each published behind quality gates.
"""

__version__ = "0.1.0"
