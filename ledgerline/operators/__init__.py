"""DataFrame-to-DataFrame operators: quality checks, the warehouse, reports,
preparation, exploration and delivery audits."""
