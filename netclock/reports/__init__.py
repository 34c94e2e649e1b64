"""Reports on KPIs, time breakdowns and event log health."""
