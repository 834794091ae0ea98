"""Query plans: the warehouse build, its refreshes, the analyses and audits, and runnable jobs."""
