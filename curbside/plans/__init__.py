"""Plans that assemble operators into the analysis' tables and jobs."""
