"""Jobs and queries, grouped by stage of the retail analytics batch."""
