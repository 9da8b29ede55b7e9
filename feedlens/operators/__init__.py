"""DataFrame -> DataFrame operators: reports, daily ETL, monitoring, experiments, dashboards."""
