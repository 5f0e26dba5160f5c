"""ETL from raw flight-passenger files to an audited star schema, with analytics and KPIs."""
