"""Models trained on the KPIs and the event log. Training is distributed, and predictions use no future events."""
