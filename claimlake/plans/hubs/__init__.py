"""Message hub monitoring: consumer lag, backlogs and partition offsets."""
