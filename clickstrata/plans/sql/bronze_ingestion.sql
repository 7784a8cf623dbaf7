SELECT * FROM {as_text(raw_events)}
