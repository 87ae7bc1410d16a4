"""Query plans: the lazy footprint model, the questions, dashboards, reports and warehouse loads."""
