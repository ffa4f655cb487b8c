from askframe.llm import queries
from askframe.queries.catalogue import main

if __name__ == "__main__":
    main(topics=[queries])
