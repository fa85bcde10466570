"""Transit models, dashboards, reports, the daily refresh and folder-level jobs."""
