FROM published_averages
