"""Process mining: status transitions and deviations from the intended process flow."""
