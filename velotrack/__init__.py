"""velotrack: bicycle-theft incident analytics on Spark.

The package turns raw incident reports (a master file and daily CSV deliveries
in a landing zone) into cleaned fact tables and summary reports, and publishes
them to files or a JDBC database.  Every step is a DataFrame transformation, so
Catalyst plans it and the work is spread over the cluster.
"""

__all__ = ["schema"]
