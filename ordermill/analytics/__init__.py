"""Revenue, product, client, inventory and data quality analytics not covered by the dashboard."""
