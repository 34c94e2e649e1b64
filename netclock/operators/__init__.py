"""DataFrame operators: the working clock, milestones, blocks, KPIs and interval joins."""
