"""Customer review analytics: lexicon-based and model-based sentiment, topic mentions and recurring complaints."""
