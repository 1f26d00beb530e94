SELECT sum(quantity)::BIGINT AS units FROM pizza_lines
