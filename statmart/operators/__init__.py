"""DataFrame transforms: refresh stages, revisions, totals, series and reports."""
