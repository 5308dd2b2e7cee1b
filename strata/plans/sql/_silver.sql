{{bronze}},
{{silver_steps}}
